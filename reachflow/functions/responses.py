"""Provider response classes and retry rules, as column expressions.

Classes: 2xx ``success``, 429 ``rate_limited``, 5xx ``transient_error``,
any other code ``permanent_failure`` (1xx, 3xx, other 4xx, 600 and up),
and ``exception`` when the call raised and left no status.  Rate limits,
transient errors and exceptions are retried, up to five attempts in all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "success"
RATE_LIMITED = "rate_limited"
TRANSIENT = "transient_error"
PERMANENT = "permanent_failure"
EXCEPTION = "exception"
RETRYABLE = (RATE_LIMITED, TRANSIENT, EXCEPTION)
MAX_ATTEMPTS = 5


def response_class(status: str | Column = "status_code") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), F.lit(EXCEPTION))
        .when((s >= 200) & (s <= 299), F.lit(SUCCESS))
        .when(s == 429, F.lit(RATE_LIMITED))
        .when((s >= 500) & (s <= 599), F.lit(TRANSIENT))
        .otherwise(F.lit(PERMANENT))
    )


#: A decimal number with white space around it at most; no suffixes, hexadecimal digits or separators.
DECIMAL = r"^[ \t\r\n]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def is_retryable(cls: str | Column = "response_class") -> Column:
    c = F.col(cls) if isinstance(cls, str) else cls
    return c.isin(*RETRYABLE)


def retry_after_seconds(header: str | Column = "retry_after") -> Column:
    """A Retry-After value in seconds when it is a finite number >= 0, else NULL."""
    h = F.col(header) if isinstance(header, str) else header
    v = F.when(h.rlike(DECIMAL), h.try_cast("double"))
    ok = v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v < F.lit(float("inf")))
    return F.when(ok, v)


def classify_status(status_code: int | None) -> str:
    """The same classes for one status in Python (used inside send tasks)."""
    if status_code is None:
        return EXCEPTION
    if 200 <= status_code <= 299:
        return SUCCESS
    if status_code == 429:
        return RATE_LIMITED
    if 500 <= status_code <= 599:
        return TRANSIENT
    return PERMANENT


def parse_retry_after(value) -> float | None:
    """Python twin of :func:`retry_after_seconds`."""
    if value is None:
        return None
    if not re.search(DECIMAL, str(value)):
        return None
    v = float(value)
    if v != v or v < 0 or v == float("inf"):
        return None
    return v
