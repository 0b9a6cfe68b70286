"""How likely each renter is to start an application within a week.

The model learns from earlier weeks: what renters had done before a cutoff, and
whether they applied in the seven days after it.  It is judged on the week before
the scoring date, which it has not seen, and stored, so that scoring needs no
learning.  Activity from the scoring date on is never read.

Counts are rounded to levels, so renters fall into few distinct cells and the
regression runs on one weighted row per cell, however many renters there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions.dates import as_date, midnight_lit
from reachflow.operators.audience import event_date_range
from reachflow.operators.outcomes import START
from reachflow.operators.scoring import PROB
from reachflow.session import materialize

OUTCOME_DAYS = 7
#: Days before the scoring date at which the weeks begin that the model learns from, and the one that judges it.
LEARN_FROM, JUDGE_FROM = (35, 28, 21, 14), 7
#: Levels of activity: name, days back, and whether only application starts count.
FEATURES = (("week", 7, False), ("month", 30, False), ("season", 120, False), ("applications", 120, True))
NAMES = [name for name, _, _ in FEATURES]


def _between(first: dt.date, last: dt.date) -> Column:
    return (F.col("event_timestamp") >= midnight_lit(first)) & (F.col("event_timestamp") < midnight_lit(last))


def _started() -> Column:
    return F.col("event_type") == START


def activity_levels(activity: DataFrame, profiles: DataFrame, cutoffs: list[dt.date], outcomes: bool) -> DataFrame:
    """One row per cutoff and renter with a profile: activity levels before it and, if asked, ``converted`` after it.

    All cutoffs are counted in one pass over the activity, one row per renter.
    """
    counts = {}
    for i, day in enumerate(cutoffs):
        for name, days, starts in FEATURES:
            back = _between(day - dt.timedelta(days=days), day)
            counts[f"{name}{i}"] = F.count_if(back & _started() if starts else back)
        after = _between(day, day + dt.timedelta(days=OUTCOME_DAYS)) & _started()
        counts[f"converted{i}"] = F.count_if(after) if outcomes else F.lit(0)
    first = min(cutoffs) - dt.timedelta(days=max(days for _, days, _ in FEATURES))
    last = max(cutoffs) + dt.timedelta(days=OUTCOME_DAYS if outcomes else 0)
    read = activity.where(event_date_range(activity, first, last) & _between(first, last))
    per_renter = read.groupBy("renter_id").agg(*(count.alias(name) for name, count in counts.items()))
    renters = profiles.select("renter_id").where("renter_id is not null").distinct()

    def level(name: str) -> Column:
        return F.floor(2 * F.log2(1.0 + F.coalesce(name, F.lit(0)))).cast("double").alias(name.rstrip("0123456789"))

    rows = [
        F.struct(
            F.lit(day).alias("cutoff"),
            *(level(f"{name}{i}") for name in NAMES),
            F.coalesce(F.col(f"converted{i}") > 0, F.lit(False)).cast("int").alias("converted"),
        )
        for i, day in enumerate(cutoffs)
    ]
    return renters.join(per_renter, "renter_id", "left").select("renter_id", F.inline(F.array(*rows)))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)


def learn_conversion_model(activity: DataFrame, profiles: DataFrame, run_date: dt.date | str, store: str) -> bool:
    """Fit the model for a scoring date and save it as ``model`` in the new folder ``store``.

    ``judgement`` beside it tells how well the model ranks and predicts the
    week before ``run_date``, which is later than all it learned from: the area
    under its curve, the mean prediction and the share that converted.
    Returns whether there were renters to learn from; without any nothing is saved.
    """
    d = as_date(run_date)
    cutoffs = [d - dt.timedelta(days=days) for days in (*LEARN_FROM, JUDGE_FROM)]
    cells = (
        activity_levels(activity, profiles, cutoffs, outcomes=True)
        .groupBy((F.col("cutoff") == cutoffs[-1]).alias("later"), *NAMES, "converted")
        .agg(F.count("*").cast("double").alias("renters"))
    )
    # In one order, so that reruns add up the same numbers in the same way.
    cells = _vectors(materialize(cells.coalesce(1).sortWithinPartitions("later", *NAMES, "converted")))
    if cells.isEmpty():
        return False
    regression = LogisticRegression(labelCol="converted", weightCol="renters", regParam=1e-4)
    model = regression.fit(cells.where("not later"))
    model.save(f"{store}/model")
    judged = model.transform(cells.where("later"))
    area = BinaryClassificationEvaluator(labelCol="converted", weightCol="renters").evaluate(judged)
    chance = vector_to_array("probability")[1]
    judged.agg(
        F.lit(d).alias("run_date"),
        F.lit(area).alias("area_under_curve"),
        (F.sum(chance * F.col("renters")) / F.sum("renters")).alias("mean_prediction"),
        (F.sum(F.col("converted") * F.col("renters")) / F.sum("renters")).alias("converted_share"),
    ).write.parquet(f"{store}/judgement")
    return True


def score_renters(
    activity: DataFrame, profiles: DataFrame, run_date: dt.date | str, model: LogisticRegressionModel, model_version: str
) -> DataFrame:
    """A probability for every renter with a profile, in the shape of the score table."""
    d = as_date(run_date)
    levels = _vectors(activity_levels(activity, profiles, [d], outcomes=False))
    return model.transform(levels).select(
        "renter_id",
        vector_to_array("probability")[1].alias(PROB),
        F.lit(model_version).alias("model_version"),
        midnight_lit(d).alias("scored_at"),
    )


def conversion_scores(
    spark: SparkSession, activity: DataFrame, profiles: DataFrame, run_date: dt.date | str, model_version: str, store: str
) -> DataFrame:
    """Learn, judge and store a model in the new folder ``store``, then store its scores there and return them."""
    if not learn_conversion_model(activity, profiles, run_date, store):
        return spark.createDataFrame([], schemas.RENTER_SEND_SCORES)
    model = LogisticRegressionModel.load(f"{store}/model")
    score_renters(activity, profiles, run_date, model, model_version).write.parquet(f"{store}/scores")
    return spark.read.schema(schemas.RENTER_SEND_SCORES).parquet(f"{store}/scores")
