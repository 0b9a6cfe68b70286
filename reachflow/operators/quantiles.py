"""Exact and approximate quantiles per group without gathering a group.

Spark's exact ``percentile`` keeps every value of a group in one task.
:func:`exact_quantiles` instead narrows down to the ranks it needs: a
fixed-width histogram per group locates the buckets holding the wanted
ranks, a second histogram over each such bucket's own range locates the
sub-buckets, and only the values of those few sub-buckets are ranked,
after collapsing repeated values into counts.  Work is spread over all
tasks and no group is ever materialized whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.session import materialize

HISTOGRAM_BUCKETS = 4096


def _qname(q: float) -> str:
    return "p" + f"{q * 100:g}".replace(".", "_")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
    buckets: int = HISTOGRAM_BUCKETS,
) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value_col`` per group.

    Quantile q is the value at 0-based position ``q * (n - 1)`` of the
    sorted non-NULL values, interpolating between neighbours; the same
    definition as Spark's ``percentile``.  Returns the group columns, ``n``
    and one column per quantile.  Groups with no non-NULL value are absent.
    """
    g = list(group_cols)
    names = list(names) if names else [_qname(q) for q in quantiles]
    # Three passes read the values; materialize them once.
    vals = materialize(
        df.select(*g, F.col(value_col).cast("double").alias("v")).where(
            F.col("v").isNotNull() & ~F.isnan("v")
        )
    )
    stats = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    bucket = F.when(
        width > 0,
        F.least(
            F.floor((F.col("v") - F.col("lo")) / width * F.lit(buckets)).cast("int"),
            F.lit(buckets - 1),
        ),
    ).otherwise(F.lit(0))
    with_bucket = vals.join(stats, g).withColumn("b", bucket)
    hist = with_bucket.groupBy(*g, "b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*g).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("upto", F.sum("c").over(w)).withColumn(
        "before", F.col("upto") - F.col("c")
    )
    # Wanted 0-based ranks: floor and ceil of q * (n - 1) for every q.
    pos = [F.lit(float(q)) * (F.col("n") - 1) for q in quantiles]
    ranks = stats.select(
        *g,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.lit("lo").alias("side"),
                        F.floor(p).cast("long").alias("r"),
                    )
                    for i, p in enumerate(pos)
                ],
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.lit("hi").alias("side"),
                        F.ceil(p).cast("long").alias("r"),
                    )
                    for i, p in enumerate(pos)
                ],
            )
        ).alias("t"),
    ).select(*g, "t.*")
    located = ranks.join(cum, g).where(
        (F.col("r") >= F.col("before")) & (F.col("r") < F.col("upto"))
    ).select(*g, "qi", "side", "r", "b", "before")
    # Second level: split each wanted bucket again over its own min..max, so
    # values crowded into one first-level bucket are still spread out.
    wanted_buckets = located.select(*g, "b").distinct()
    in_buckets = with_bucket.join(wanted_buckets, g + ["b"], "left_semi").select(*g, "b", "v")
    spans = in_buckets.groupBy(*g, "b").agg(F.min("v").alias("blo"), F.max("v").alias("bhi"))
    bwidth = F.col("bhi") - F.col("blo")
    sub = F.when(
        bwidth > 0,
        F.least(
            F.floor((F.col("v") - F.col("blo")) / bwidth * F.lit(buckets)).cast("int"),
            F.lit(buckets - 1),
        ),
    ).otherwise(F.lit(0))
    with_sub = in_buckets.join(spans, g + ["b"]).withColumn("b2", sub)
    hist2 = with_sub.groupBy(*g, "b", "b2").agg(F.count(F.lit(1)).alias("c2"))
    w2 = Window.partitionBy(*g, "b").orderBy("b2").rowsBetween(Window.unboundedPreceding, 0)
    cum2 = hist2.withColumn("upto2", F.sum("c2").over(w2)).withColumn("before2", F.col("upto2") - F.col("c2"))
    rel = F.col("r") - F.col("before")
    located2 = located.join(cum2, g + ["b"]).where(
        (rel >= F.col("before2")) & (rel < F.col("upto2"))
    ).select(*g, "qi", "side", "r", "b", "b2", (F.col("before") + F.col("before2")).alias("before"))
    wanted_subs = located2.select(*g, "b", "b2").distinct()
    in_subs = with_sub.join(wanted_subs, g + ["b", "b2"], "left_semi")
    counted = in_subs.groupBy(*g, "b", "b2", "v").agg(F.count(F.lit(1)).alias("k"))
    wv = Window.partitionBy(*g, "b", "b2").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("vupto", F.sum("k").over(wv)).withColumn(
        "vbefore", F.col("vupto") - F.col("k")
    )
    picked = (
        located2.join(ranked, g + ["b", "b2"])
        .where(
            (F.col("r") - F.col("before") >= F.col("vbefore"))
            & (F.col("r") - F.col("before") < F.col("vupto"))
        )
        .select(*g, "qi", "side", "v")
    )
    sides = picked.groupBy(*g, "qi").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
    )
    frac_of = {i: p for i, p in enumerate(pos)}
    with_n = sides.join(stats.select(*g, "n"), g)
    frac = F.lit(0.0)
    for i, p in frac_of.items():
        frac = F.when(F.col("qi") == i, p - F.floor(p)).otherwise(frac)
    value = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac
    per_q = with_n.select(*g, "n", "qi", value.alias("q"))
    wide = per_q.groupBy(*g, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(nm) for i, nm in enumerate(names)]
    )
    return wide


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    ``percentile_approx`` returns actual values whose rank error is at
    most ``n / accuracy``; the exact count ``n`` comes with them.
    """
    g = list(group_cols)
    names = list(names) if names else [_qname(q) for q in quantiles]
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    agg = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, list(quantiles), accuracy).alias("_qs"),
    )
    return agg.select(
        *g, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)]
    )
