"""Audience selection: activity windows, eligibility filters and joins.

The audience is the set of lapsed, contactable, unsuppressed churned
renters with enough recent searches.  Everything here is a lazy
transformation; Catalyst pushes the filters into the parquet scans, and
the aggregations on ``renter_id`` combine map-side before the shuffle, so
a single renter holding a large share of the activity costs one partial
row per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.functions.dates import as_date, midnight_lit, utc_date
from reachflow.functions.text import is_present

SEARCH = "search"
CHURNED = "churned"
WINDOW_DAYS = 90
MIN_SEARCHES = 3
INACTIVE_DAYS = 30


# -- activity -------------------------------------------------------------


def event_date_range(activity: DataFrame, first: dt.date, last_exclusive: dt.date):
    """A partition filter on ``event_date`` when the input is the ingested table.

    The ingested activity table is partitioned by UTC event date; filtering
    that column as well as the timestamp lets Spark skip every day folder
    outside the window instead of scanning the whole history.
    """
    if "event_date" not in activity.columns:
        return F.lit(True)
    return (F.col("event_date") >= F.lit(first)) & (F.col("event_date") < F.lit(last_exclusive))


def activity_window(
    activity: DataFrame, run_date: dt.date | str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Search events in ``[d - days 00:00, d 00:00)`` UTC, all columns.

    The event type must equal ``search`` exactly; repeated rows are kept.
    """
    d = as_date(run_date)
    return activity.where(
        event_date_range(activity, d - dt.timedelta(days=days), d)
        & (F.col("event_type") == F.lit(SEARCH))
        & (F.col("event_timestamp") >= midnight_lit(run_date, -days))
        & (F.col("event_timestamp") < midnight_lit(run_date))
    )


def activity_counts(
    activity: DataFrame,
    run_date: dt.date | str,
    min_searches: int = MIN_SEARCHES,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Searches per renter in the window, keeping renters with enough.

    Every row counts, repeats included (there is no event id).
    """
    return (
        activity_window(activity, run_date, days)
        .where(F.col("renter_id").isNotNull())
        .groupBy("renter_id")
        .agg(F.count(F.lit(1)).alias("search_count"))
        .where(F.col("search_count") >= F.lit(min_searches))
    )


# -- profile filters ------------------------------------------------------


def status_is(status: str = CHURNED) -> Column:
    return F.col("subscription_status") == F.lit(status)


def has_consent() -> Column:
    # NULL is no consent: a filter drops it.
    return F.col("sms_consent")


def is_contactable() -> Column:
    return is_present("phone")


def is_inactive(run_date: dt.date | str, days: int = INACTIVE_DAYS) -> Column:
    # Logged in before midnight of d - days, i.e. at least days + 1 calendar
    # days back; a NULL login fails.
    return F.col("last_login") < midnight_lit(run_date, -days)


def not_on_dnd(run_date: dt.date | str) -> Column:
    # date(dnd_until) < d is the same as dnd_until < midnight of d (UTC).
    return F.col("dnd_until").isNull() | (F.col("dnd_until") < midnight_lit(run_date))


def status_filter(profiles: DataFrame, status: str = CHURNED) -> DataFrame:
    """Profile rows whose subscription status equals ``status`` exactly."""
    return profiles.where(status_is(status))


def consent_filter(profiles: DataFrame) -> DataFrame:
    """Profile rows with explicit SMS consent; NULL is no consent."""
    return profiles.where(has_consent())


def contactable_filter(profiles: DataFrame) -> DataFrame:
    """Profile rows with a phone that is not blank; no format check."""
    return profiles.where(is_contactable())


def inactivity_filter(
    profiles: DataFrame, run_date: dt.date | str, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Profile rows whose last login is before midnight of ``d - days``."""
    return profiles.where(is_inactive(run_date, days))


def dnd_filter(profiles: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Profile rows not under do-not-disturb on the run date."""
    return profiles.where(not_on_dnd(run_date))


def eligible(run_date: dt.date | str, status: str = CHURNED) -> Column:
    """All five eligibility rules as one predicate."""
    return (
        status_is(status)
        & has_consent()
        & is_contactable()
        & is_inactive(run_date)
        & not_on_dnd(run_date)
    )


def eligibility_filter(profiles: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Status, consent, contactable, inactivity and do-not-disturb filters."""
    return profiles.where(eligible(run_date))


# -- latest row per renter ------------------------------------------------


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def profile_order(columns: list[str] | None = None) -> Column:
    """Ordering struct: latest login first, then smaller phone, then email.

    NULLs go last everywhere; the remaining columns only make the choice
    deterministic between rows that agree on these three.
    """
    present = set(columns) if columns is not None else None

    def has(c: str) -> bool:
        return present is None or c in present

    parts = [F.col("last_login").isNull(), -F.unix_micros("last_login")]
    for c in ("phone", "email", "subscription_status", "dnd_until", "created_at"):
        if has(c):
            parts += _asc_nulls_last(c)
    for c in ("sms_consent", "email_consent"):
        if has(c):
            parts += [F.col(c).isNull(), ~F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def pick_latest_profile(profiles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per renter (and extra ``keys``): the first by :func:`profile_order`.

    Written as a ``min_by`` aggregation rather than a window so the choice is
    combined partially on the map side; a renter with many rows never lands
    whole in one task.
    """
    keys = ["renter_id"] + (keys or [])
    cols = profiles.columns
    value_cols = [c for c in cols if c not in keys]
    picked = (
        profiles.where(F.col("renter_id").isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*value_cols), profile_order(cols)).alias("_p"))
    )
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in value_cols]).select(
        *cols
    )


def latest_profile(
    profiles: DataFrame, run_date: dt.date | str, columns: list[str] | None = None
) -> DataFrame:
    """Per renter, the latest login among rows that passed every filter.

    Filtering comes first: an older eligible row qualifies a renter even
    when a newer row opted out.  ``columns`` narrows the carried columns
    (the filters still see every column they need).
    """
    kept = eligibility_filter(profiles, run_date)
    if columns is not None:
        kept = kept.select(*columns)
    return pick_latest_profile(kept)


def latest_first_profile(profiles: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Per renter, the latest row of all, kept only if it is eligible."""
    return eligibility_filter(pick_latest_profile(profiles), run_date)


# -- joins and projection -------------------------------------------------


def join_activity(latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Latest eligible profiles that also have enough searches."""
    return latest.select("renter_id", "email", "phone", "last_login").join(
        counts.select("renter_id", "search_count"), "renter_id", "inner"
    )


def suppressed_ids(suppressions: DataFrame) -> DataFrame:
    """Distinct non-NULL suppressed renter ids (reason and date ignored)."""
    return suppressions.select("renter_id").where(F.col("renter_id").isNotNull()).distinct()


def exclude_suppressed(rows: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Drop rows of renters with any suppression row.

    A left anti join: several suppression rows exclude once and never
    multiply rows; NULL ids on either side match nothing.
    """
    return rows.join(suppressed_ids(suppressions), "renter_id", "left_anti")


def days_since(run_date: dt.date | str, col: str = "last_login") -> Column:
    """Whole calendar days from the UTC date of ``col`` to the run date."""
    return F.datediff(F.lit(as_date(run_date)), utc_date(col)).cast("long")


def audience_projection(rows: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Audience-shaped projection with calendar days since the last login.

    Rows without a login are left out; logins after ``d`` give negative days.
    """
    out = rows.where(F.col("last_login").isNotNull()).withColumn(
        "days_since_login", days_since(run_date)
    )
    cols = ["renter_id", "email", "phone", "last_login"]
    if "search_count" in rows.columns:
        cols.append("search_count")
    return out.select(*cols, "days_since_login")
