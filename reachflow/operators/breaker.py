"""A circuit breaker replayed over each run's batches.

The breaker opens after repeated failures, holds batches back for a while,
then lets one through as a probe: a sent probe closes it, a failed one opens
it anew.  What it does next depends on all it did before, so a run's batches
pass through one task in order; the task keeps the breaker's state and never
the batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.functions import responses as RS
from reachflow.operators.delivery import BATCH_KEY, RUN_KEY
from reachflow.session import ship_package

OPENING_SCHEMA = (
    "campaign_id string, dag_run_id string, trip_batch_id bigint, opened_at timestamp, "
    "held_back bigint, held_back_sent bigint, probes bigint, closed_by bigint"
)
_COUNTED = pa.schema(
    [("campaign_id", pa.string()), ("dag_run_id", pa.string())]
    + [(name, pa.int64()) for name in ("trip_batch_id", "opened", "held_back", "held_back_sent", "probes", "closed_by")]
)


@dataclass
class Breaker:
    """The breaker of one run.  Times are microseconds."""

    run: tuple
    failures: int
    cooldown: int
    streak: int = 0
    now: int = 0
    opening: dict | None = None
    held_until: int = 0

    def take(self, batch_id: int, sent: bool, started: int | None, ended: int | None) -> dict | None:
        """Pass one batch; returns the opening that it ends, if any."""
        # A batch without times happens when the one before it ended.
        started = self.now if started is None else started
        self.now = self.now if ended is None else ended
        if self.opening is None:
            self.streak = 0 if sent else self.streak + 1
            if self.streak >= self.failures:
                self.held_until = self.now + self.cooldown
                self.opening = dict(
                    zip(_COUNTED.names, (*self.run, batch_id, self.now, 0, 0, 0, None), strict=True)
                )
        elif started < self.held_until:
            self.opening["held_back"] += 1
            self.opening["held_back_sent"] += sent
        else:
            self.opening["probes"] += 1
            if sent:
                closed, self.opening, self.streak = self.opening | {"closed_by": batch_id}, None, 0
                return closed
            self.held_until = self.now + self.cooldown
        return None


def breaker_openings(attempts: DataFrame, failures: int = 3, cooldown_seconds: float = 60) -> DataFrame:
    """One row each time a run's breaker changes from closed to open.

    It opens when ``failures`` batches in a row were not sent, as the last of
    them ends.  Batches that start within ``cooldown_seconds`` of that are held
    back; the next one is a probe.  ``held_back_sent`` counts batches held back
    that had in fact been sent, the price of the breaker.  ``closed_by`` is the
    probe that closed it, NULL if it stayed open.  Repeated log rows change
    nothing; rows without a batch id are left out.
    """
    ship_package(attempts.sparkSession)
    cooldown = round(cooldown_seconds * 1_000_000)
    batches = (
        attempts.where(F.col("batch_id").isNotNull())
        .groupBy(*BATCH_KEY)
        .agg(
            F.max(RS.response_class() == RS.SUCCESS).alias("sent"),
            F.unix_micros(F.min("event_ts")).alias("started"),
            F.unix_micros(F.max("event_ts")).alias("ended"),
        )
        .repartition(*RUN_KEY)
        .sortWithinPartitions(*BATCH_KEY)
    )

    def replay(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        breaker = None
        for part in parts:
            found = []
            for campaign_id, dag_run_id, *batch in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if breaker is None or breaker.run != (campaign_id, dag_run_id):
                    if breaker and breaker.opening:
                        found.append(breaker.opening)
                    breaker = Breaker((campaign_id, dag_run_id), failures, cooldown)
                if closed := breaker.take(*batch):
                    found.append(closed)
            yield pa.RecordBatch.from_pylist(found, _COUNTED)
        if breaker and breaker.opening:
            yield pa.RecordBatch.from_pylist([breaker.opening], _COUNTED)

    counted = ", ".join(f"{name} {'string' if name in RUN_KEY else 'bigint'}" for name in _COUNTED.names)
    return batches.mapInArrow(replay, counted).select(
        *RUN_KEY,
        "trip_batch_id",
        F.timestamp_micros("opened").alias("opened_at"),
        "held_back",
        "held_back_sent",
        "probes",
        "closed_by",
    )


def opening_messages(openings: DataFrame) -> DataFrame:
    """``breaker_open`` notification rows, one for each opening."""
    return openings.select(
        *RUN_KEY,
        "trip_batch_id",
        F.lit("breaker_open").alias("kind"),
        F.format_string(
            "Run %s of %s: breaker opened at batch %d", F.col("dag_run_id"), F.col("campaign_id"), F.col("trip_batch_id")
        ).alias("message"),
    )
