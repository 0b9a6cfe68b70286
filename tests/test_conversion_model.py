"""The conversion model on the sample tables, and on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from reachflow import jobs, schemas
from reachflow.plans.conversion_model import activity_levels, score_renters
from reachflow.sources.tables import read_source
from tests.conftest import data_root
from tests.rows import activity, profile, profiles


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    folder, store = f"{data_root()}/sf0.1", str(tmp_path_factory.mktemp("model"))
    return folder, store, jobs.conversion_scores(spark, folder, store=store).toPandas().set_index("renter_id")


def test_scores_rank_and_predict_the_week_after(spark, scored):
    folder, store, scores = scored
    renters = read_source(spark, folder, "renter_profiles").select("renter_id").dropna().distinct().count()
    assert len(scores) == renters and scores.index.is_unique
    chance = scores["predicted_conversion_probability"]
    assert chance.between(0, 1).all() and set(scores["model_version"]) == {"v4"}
    after = F.col("event_timestamp").between("2026-10-25 00:00:00", "2026-10-31 23:59:59.999999")
    rows = read_source(spark, folder, "renter_activity").where(after & (F.col("event_type") == "application_start"))
    converted = chance.index.isin([r[0] for r in rows.select("renter_id").distinct().collect()])
    ranks, n = chance.rank(), converted.sum()
    area = (ranks[converted].sum() - n * (n + 1) / 2) / (n * (len(chance) - n))
    assert n >= 500 and area >= 0.6
    assert abs(chance.mean() / converted.mean() - 1) <= 0.25
    judged = spark.read.parquet(f"{store}/judgement").first()
    assert judged.area_under_curve >= 0.6 and abs(judged.mean_prediction / judged.converted_share - 1) < 0.25


def test_later_activity_and_row_order_change_no_score(spark, scored):
    folder, store, scores = scored
    before = read_source(spark, folder, "renter_activity").where("event_timestamp < '2026-10-25'").repartition(5)
    people = read_source(spark, folder, "renter_profiles").repartition(3)
    model = LogisticRegressionModel.load(f"{store}/model")
    again = score_renters(before, people, "2026-10-25", model, "v4").toPandas().set_index("renter_id")
    name = "predicted_conversion_probability"
    assert (again[name].sort_index() - scores[name].sort_index()).abs().max() < 1e-9


def test_levels_stop_at_the_cutoff_and_outcomes_start_there(spark):
    day = dt.date(2026, 10, 1)
    done = activity(spark, [
        ("r1", "search", "2026-09-30 23:59:59"), ("r1", "application_start", "2026-10-01 00:00:00"),
        ("r2", "application_start", "2026-09-01 00:00:00"), ("r2", "application_start", "2026-10-08 00:00:00"), (None, "search", None),
    ])
    people = profiles(spark, [profile("r1"), profile("r1"), profile("r2"), profile("r3"), profile(None)])
    found = {r.renter_id: tuple(r)[2:] for r in activity_levels(done, people, [day], outcomes=True).collect()}
    assert found == {"r1": (2, 2, 2, 0, 1), "r2": (0, 2, 2, 2, 0), "r3": (0, 0, 0, 0, 0)}
    assert {r.converted for r in activity_levels(done, people, [day], outcomes=False).collect()} == {0}


def test_no_renters_give_no_scores(spark, scratch):
    empty = spark.createDataFrame([], schemas.RENTER_PROFILES)
    found = jobs.CM.conversion_scores(spark, activity(spark, [("r1", "search", None)]), empty, "2026-10-25", "v4", scratch)
    assert found.count() == 0
