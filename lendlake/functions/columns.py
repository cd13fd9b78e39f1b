"""Column helpers used across the operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation. Rounding is half-up; a ratio with divisor 0 is null.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses accepted by the loan rules, in the order of their status keys.
LOAN_STATUSES = [
    "pending", "approved", "rejected", "withdrawn",
    "active", "paid_off", "defaulted", "cancelled",
]
# Display names of the loan statuses.
STATUS_NAMES = {
    "pending": "Pending Review", "approved": "Approved", "rejected": "Rejected",
    "withdrawn": "Withdrawn", "active": "Active", "paid_off": "Paid Off",
    "defaulted": "Defaulted", "cancelled": "Cancelled",
}
# User roles.
USER_ROLES = ["borrower", "lender", "admin"]
# Application statuses that still wait for a decision.
PENDING_APPLICATION_STATUSES = ["pending", "submitted", "under_review"]

OPEN_END_DATE = _dt.date(9999, 12, 31)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(col(c)))


def credit_tier(score, upper: bool = False) -> Column:
    """Tier name from a credit score: >=750 Excellent, >=650 Good, >=550 Fair, else Poor; null NO_SCORE."""
    s = col(score)
    names = ("EXCELLENT", "GOOD", "FAIR", "POOR") if upper else ("Excellent", "Good", "Fair", "Poor")
    return (
        F.when(s.isNull(), F.lit("NO_SCORE"))
        .when(s >= 750, F.lit(names[0]))
        .when(s >= 650, F.lit(names[1]))
        .when(s >= 550, F.lit(names[2]))
        .otherwise(F.lit(names[3]))
    )


def credit_rating(score) -> Column:
    """Profile rating: like ``credit_tier`` but a null score is Poor."""
    s = col(score)
    return (
        F.when(s >= 750, "Excellent").when(s >= 650, "Good").when(s >= 550, "Fair").otherwise("Poor")
    )


def term_category(months) -> Column:
    m = col(months)
    return (
        F.when(m.isNull(), "unknown").when(m <= 6, "short").when(m <= 24, "medium").otherwise("long")
    )


# ISO 8601: a date with or without hyphens, then perhaps a time of day with an offset.
_ISO_TEXT = (r"^(\d{4}-\d\d-\d\d|\d{8})([T ]([01]\d|2[0-3])(:?[0-5]\d(:?[0-5]\d([.,]\d+)?)?)?"
             r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?$")


def date_key(*candidates) -> Column:
    """``yyyyMMdd`` integer of the first date, timestamp or ISO text; 19700101 when there is none.

    The date is the one written: a time of day or an offset never moves it. Other text, and
    days that no calendar has, count as missing.
    """
    keys = []
    for c in candidates:
        text = col(c).cast("string")
        day = F.translate(F.substring(text, 1, 10), "-", "")
        day = F.substring(day, 1, 8)
        known = F.try_to_timestamp(day, F.lit("yyyyMMdd")).isNotNull()
        keys.append(F.when(F.rlike(text, F.lit(_ISO_TEXT)) & known, day.cast("int")))
    return F.coalesce(*keys, F.lit(19700101))


def money(c, precision: int = 15, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places and cast to ``decimal(precision, scale)``."""
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def mean(c, scale: int, precision: int) -> Column:
    """Aggregate: exact mean of the non-null values rounded half-up once to ``scale`` places.

    ``round(avg(x))`` would round twice (``avg`` of a decimal keeps only a few extra
    places), which can move a half-cent boundary on large groups.
    """
    return ratio(F.sum(col(c).cast("decimal(38,4)")), F.count(col(c)), scale, precision)


def safe_decimal(c, precision: int = 15, scale: int = 2, default=0) -> Column:
    """Decimal value of ``c``; null or not a number gives ``default``."""
    typed = F.expr(f"try_cast(`{c}` AS DECIMAL({precision},{scale}))") if isinstance(c, str) else \
        c.try_cast(f"decimal({precision},{scale})")
    return F.coalesce(typed, F.lit(default).cast(f"decimal({precision},{scale})"))


def ratio(num, den, scale: int, precision: int = 10, zero=None) -> Column:
    """``num / den`` rounded half-up once; ``zero`` (default null) when the divisor is 0 or null.

    Both may have up to six decimal places. Integer division keeps the quotient from being cut before it is rounded.
    """
    n, d = (col(c).cast("decimal(38,6)") for c in (num, den))
    size = F.nullif(F.abs(d), F.lit(0).cast("decimal(38,6)"))
    units = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale) + size, size * F.lit(2))
    units = F.when((n < 0) != (d < 0), -units).otherwise(units)
    q = (units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")
    if zero is None:
        return q
    return F.coalesce(q, F.lit(zero).cast(f"decimal({precision},{scale})"))


def ts(value: str) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(value).cast("timestamp_ntz")


def as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def json_object(*names, **exprs) -> Column:
    """JSON object text keeping null members (like SQL ``JSON_OBJECT``)."""
    fields = [col(n).alias(n) for n in names] + [col(e).alias(k) for k, e in exprs.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


_EPOCH = "1970-01-01 00:00:00"


def ntz_to_instant(c) -> Column:
    """Wall-clock timestamp read as UTC, as an instant (``timestamp``), independent of the session time zone.

    Streaming watermarks need instants; the sources store wall-clock values.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col(c))
    return F.timestamp_micros(micros)


def instant_to_ntz(c) -> Column:
    """Inverse of ``ntz_to_instant``: the UTC wall clock of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), F.lit(_EPOCH).cast("timestamp_ntz"))
