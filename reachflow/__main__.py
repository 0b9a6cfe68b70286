"""Run one job over a source folder and store its result as parquet.

    python -m reachflow build_audience --source /data/campaigns --out /data/out/audience \
        --param run_date=2026-10-28

Parameters are passed as ``name=value``; values are kept as text except
numbers, which are converted.  The session time zone is set to UTC.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reachflow import jobs
from reachflow.streaming import jobs as stream_jobs


def available() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    table = available()
    parser = argparse.ArgumentParser(prog="reachflow", description="Run a reachflow job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--source", required=True, help="folder of source parquet tables")
    parser.add_argument("--out", required=True, help="where to write the result as parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"reachflow-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = table[args.job](spark, args.source, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
