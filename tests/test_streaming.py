"""Streams stopped and restarted from saved progress end where the batch job ends."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from reachflow import jobs
from reachflow.operators import delivery as DL
from reachflow.streaming import jobs as SJ


def split_table(src_dir: str, name: str, out_dir: str, parts: int) -> list[str]:
    """Cut the table into ``parts`` pieces, each paired with its file path."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    folder = f"{out_dir}/staged/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    return [
        (table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
        for i in range(parts)
    ]


def land(pieces):
    for table, path in pieces:
        pq.write_table(table, path)


def test_metrics_stream_restart_equals_batch(spark, sf01, scratch):
    pieces = split_table(sf01, "attempt_log", scratch, 4)
    source = f"{scratch}/live"
    os.makedirs(f"{source}/attempt_log.parquet")
    moved = [(t, p.replace(f"{scratch}/staged", source)) for t, p in pieces]
    land(moved[:2])
    store = f"{scratch}/store"
    first = SJ.delivery_metrics_stream(spark, source, store).count()
    land(moved[2:])
    final = SJ.delivery_metrics_stream(spark, source, store)
    expected = DL.delivery_metrics(spark.read.parquet(f"{sf01}/attempt_log.parquet"))
    assert first > 0
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_ingest_stream_restart_keeps_every_row_once(spark, sf01, scratch):
    pieces = split_table(sf01, "renter_activity", scratch, 3)
    source = f"{scratch}/live"
    os.makedirs(f"{source}/renter_activity.parquet")
    moved = [(t, p.replace(f"{scratch}/staged", source)) for t, p in pieces]
    land(moved[:1])
    store = f"{scratch}/store"
    SJ.ingest_activity_stream(spark, source, store)
    land(moved[1:])
    final = SJ.ingest_activity_stream(spark, source, store)
    expected = jobs.ingest_activity(spark, sf01, f"{scratch}/batch")
    assert final.count() == expected.count()
    assert final.exceptAll(expected).count() == 0
    quarantine = SJ.read_quarantine(spark, store).count()
    assert final.count() + quarantine == spark.read.parquet(f"{sf01}/renter_activity.parquet").count()


def test_alert_stream_restart_equals_batch(spark, sf01, scratch):
    pieces = split_table(sf01, "attempt_log", scratch, 3)
    source = f"{scratch}/live"
    os.makedirs(f"{source}/attempt_log.parquet")
    os.symlink(f"{sf01}/alert_rules.parquet", f"{source}/alert_rules.parquet")
    moved = [(t, p.replace(f"{scratch}/staged", source)) for t, p in pieces]
    land(moved[:2])
    store = f"{scratch}/store"
    SJ.rolling_error_rates_stream(spark, source, store)
    land(moved[2:])
    final = SJ.rolling_error_rates_stream(spark, source, store)
    expected = jobs.rolling_error_rates(spark, sf01)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_late_rows_can_cancel_an_alert(spark, scratch):
    import datetime as dt

    from reachflow import schemas

    base = dt.datetime(2026, 10, 28, 5, 0, tzinfo=dt.timezone.utc)

    def call(i, code):
        return ("c1", dt.date(2026, 10, 28), "run", i, 0, 100, code, None, None, 5.0, base + dt.timedelta(seconds=i))

    source = f"{scratch}/live"
    rules = spark.createDataFrame([("provider_5xx", "error_5xx_rate", ">", 0.05, 10, "P1")], schemas.ALERT_RULES)
    rules.coalesce(1).write.parquet(f"{source}/alert_rules.parquet")
    folder = f"{source}/attempt_log.parquet"
    first = spark.createDataFrame([call(0, 503), call(1, 200)], schemas.ATTEMPT_LOG)
    late = spark.createDataFrame([call(i, 200) for i in range(2, 40)], schemas.ATTEMPT_LOG)
    first.coalesce(1).write.parquet(folder)
    store = f"{scratch}/store"
    assert SJ.rolling_error_rates_stream(spark, source, store).count() > 0
    late.coalesce(1).write.mode("append").parquet(folder)
    assert SJ.rolling_error_rates_stream(spark, source, store).count() == 0


WAITING = {
    "rolling_error_rates_stream": "attempt_log",
    "ingest_activity_stream": "renter_activity",
    "delivery_metrics_stream": "attempt_log",
    "sustained_threshold_stream": "host_gauges",
}


@pytest.mark.parametrize("name", sorted(WAITING))
def test_waiting_files_form_one_micro_batch(spark, sf01, scratch, name):
    """Every micro-batch rebuilds the days it touches, so a backlog must not do that once per file."""
    source = f"{scratch}/live"
    os.makedirs(f"{source}/{WAITING[name]}.parquet")
    os.symlink(f"{sf01}/alert_rules.parquet", f"{source}/alert_rules.parquet")
    pieces = split_table(sf01, WAITING[name], scratch, 3)
    land([(t, p.replace(f"{scratch}/staged", source)) for t, p in pieces])
    getattr(SJ, name)(spark, source, f"{scratch}/store")
    commits = glob.glob(f"{scratch}/store/_checkpoint*/**/commits/[0-9]*", recursive=True)
    assert {os.path.basename(path) for path in commits} == {"0"}
