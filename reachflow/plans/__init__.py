"""Composed plans: audiences, sends and the daily campaign run."""
