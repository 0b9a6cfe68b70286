"""Readers and writers: typed source tables, snapshots, ledgers, reports."""
