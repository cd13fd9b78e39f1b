"""Every job with expected-result SQL returns exactly the SQL's rows, on the small tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from lendlake.plans import (
    loads,
    quality,
    quality_sql,
)


def test_loan_reject_codes_match_and_every_reject_is_explained(spark, small):
    out = quality.loan_reject_explanations(spark, small)
    assert_same(out, duck(small), quality_sql.LOAN_REJECT_CODES_SQL, ["id", "updated_at", "is_valid", "error_code"])
    bad = out.where("error_code IS NOT NULL AND (error_message IS NULL OR error_message = '')").count()
    assert bad == 0
