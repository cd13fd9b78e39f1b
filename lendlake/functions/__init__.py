"""Column and frame helpers."""

from lendlake.functions.columns import (
    LOAN_STATUSES,
    PENDING_APPLICATION_STATUSES,
    STATUS_NAMES,
    USER_ROLES,
    clean,
    credit_rating,
    credit_tier,
    date_key,
    json_object,
    money,
    ratio,
    term_category,
    ts,
)
from lendlake.functions.frames import distinct_rows, earliest_rows, latest_rows, top_per_group

__all__ = [
    "LOAN_STATUSES", "PENDING_APPLICATION_STATUSES", "STATUS_NAMES", "USER_ROLES",
    "clean", "credit_rating", "credit_tier", "date_key", "json_object", "money", "ratio",
    "term_category", "ts", "distinct_rows", "earliest_rows", "latest_rows", "top_per_group",
]
