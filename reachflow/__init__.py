"""reachflow: campaign audience selection and delivery analytics on Spark.

The package builds reproducible campaign audiences from renter activity,
profile, consent and suppression tables, narrows them with model scores,
checks their size against history, delivers them in batches against a
ledger of earlier sends, and turns the delivery logs into reports,
reconciliations and batch or streaming alerts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can push filters into the scans, prune
columns and pick join strategies.  Jobs that read source folders live in
:mod:`reachflow.jobs`.
"""

__version__ = "0.1.0"
