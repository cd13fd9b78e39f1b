"""Views for SQL users: the reporting views and the star schema as temporary views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendlake.operators import reports as rp
from lendlake.operators import warehouse as wh
from lendlake.plans.common import AS_OF, current_loans, current_users, sources
from lendlake.plans.warehouse import fact_rows, product_dimension


def register_views(spark: SparkSession, base: str, as_of=AS_OF) -> list[str]:
    """Register active_loans, portfolio_dashboard, safe_user_profile and the star schema
    (fact_loan, dim_user, dim_product, dim_date) as temporary views; returns their names."""
    src = sources(spark, base)
    loans, users = current_loans(src), current_users(src)
    views = {
        "active_loans": rp.active_loans_view(loans, users),
        "portfolio_dashboard": rp.portfolio_dashboard(users, src.wallet_account, loans),
        "safe_user_profile": rp.safe_user_profiles(users),
        "fact_loan": fact_rows(spark, base, as_of),
        "dim_user": wh.user_versions(src.user_account),
        "dim_product": product_dimension(src.loan_product, as_of),
        "dim_date": wh.date_dimension_between(src.loan.selectExpr(
            "min(to_date(created_at)) AS s", "max(to_date(created_at)) AS e")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
