"""Builders of small typed frames for tests."""

from __future__ import annotations

import datetime as dt

from reachflow import schemas


def ts(text: str) -> dt.datetime:
    """An aware UTC instant from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def profile(renter_id, phone="+12125550101", last_login="2026-09-01 10:00:00", status="churned",
            sms=True, dnd=None, email=None, created="2024-01-01 00:00:00", email_consent=True):
    return (
        renter_id,
        email if email is not None else f"{renter_id}@example.com",
        phone,
        ts(last_login) if last_login else None,
        status,
        sms,
        email_consent,
        ts(dnd) if dnd else None,
        ts(created),
    )


def profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.RENTER_PROFILES)


def activity(spark, rows):
    """Rows of (renter_id, event_type, 'timestamp')."""
    full = [(r, e, ts(t) if t else None, None, "web", None) for r, e, t in rows]
    return spark.createDataFrame(full, schemas.RENTER_ACTIVITY)


def suppressions(spark, ids):
    return spark.createDataFrame([(i, "unsubscribed", None) for i in ids], schemas.SUPPRESSION_LIST)
