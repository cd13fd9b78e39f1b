"""Market jobs: snapshots, reference lists, as-of fx, USD conversion, enrichment
and credit tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import credit_tier
from lendlake.operators import market as mk
from lendlake.plans.common import AS_OF, current_loans, current_users, sources
from lendlake.sources.sinks import fresh_folder

# Credit tier bands: code, lowest and highest score (inclusive), risk weight, default probability.
TIER_BANDS = [
    ("EXCELLENT", 750, 850, "0.2000", "0.0100"),
    ("GOOD", 650, 749, "0.4000", "0.0300"),
    ("FAIR", 550, 649, "0.7000", "0.0800"),
    ("POOR", 300, 549, "1.0000", "0.1500"),
]
# The band of users without a score.
NO_SCORE_BAND = ("NO_SCORE", "1.2000", "0.2000")


def latest_market_snapshot(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    rates = sources(spark, base).market_rates
    return mk.latest_snapshot(rates, as_of).select(
        "series", "code", "category", "base_currency", "rate", "term_months", "effective_date")


def reference_lookup(spark: SparkSession, base: str) -> DataFrame:
    return mk.market_reference(sources(spark, base).loan_product)


def fx_rate_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each current loan with the fx rate in force on its creation date."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "currency_code", "created_at"]).select(
        F.col("id").alias("loan_id"), "currency_code", F.to_date("created_at").alias("loan_date"))
    out = mk.rate_as_of(loans, src.market_rates, "loan_date")
    return out.select("loan_id", "currency_code", "loan_date", "rate_date", "fx_rate")


def usd_conversion_rows(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "currency_code", "principal_amount"])
    out = mk.convert_to_usd(loans, src.market_rates, as_of)
    return out.select(F.col("id").alias("loan_id"), "currency_code", "principal_amount", "fx_rate",
                      "amount_usd", "warning")


def usd_conversion(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Principal in USD at the latest fx snapshot; missing rates are logged as WARNING rows."""
    rows = usd_conversion_rows(spark, base, as_of)
    log = fresh_folder(spark, "fx_warnings")
    rows.where(F.col("warning").isNotNull()).select(
        F.lit("loan").alias("source_table"), F.col("loan_id").cast("string").alias("source_record_id"),
        F.lit("currency_code").alias("field_name"), F.col("warning").alias("error_code"),
        F.lit("WARNING").alias("severity"),
    ).write.mode("append").parquet(log)
    return rows


def usd_exposure_by_currency(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Outstanding exposure of active loans per currency, local and in USD."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "status", "currency_code", "outstanding_balance"]).where(
        F.lower(F.trim("status")) == "active")
    priced = mk.with_fx_rate(loans, mk.fx_snapshot(src.market_rates, as_of))
    usd = F.when(F.col("fx_rate").isNotNull(), F.round(F.try_divide("outstanding_balance", "fx_rate"), 2))
    return priced.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("active_loans"),
        F.sum("outstanding_balance").cast("decimal(25,2)").alias("outstanding_local"),
        F.first("fx_rate").alias("fx_rate"),
        F.sum(usd).cast("decimal(25,2)").alias("outstanding_usd"),
    )


def loan_enrichment(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "product_code", "borrower_id", "interest_rate"])
    users = current_users(src, ["id", "updated_at", "credit_score"])
    return mk.enrich_loans(loans, users, src.loan_product, src.market_rates, as_of)


def credit_tier_assignment(spark: SparkSession, base: str) -> DataFrame:
    users = current_users(sources(spark, base), ["id", "updated_at", "credit_score"])
    return users.select(F.col("id").alias("user_id"), "credit_score",
                        credit_tier("credit_score").alias("credit_tier"))


def credit_tier_range(spark: SparkSession, base: str) -> DataFrame:
    """Range join of users to the tier bands (a broadcast of four fixed rows)."""
    users = current_users(sources(spark, base), ["id", "updated_at", "credit_score"])
    bands = spark.createDataFrame(
        [(c, lo, hi, w, p) for c, lo, hi, w, p in TIER_BANDS],
        "tier_code string, min_score int, max_score int, risk_weight string, default_probability string",
    ).select("tier_code", "min_score", "max_score",
             F.col("risk_weight").cast("decimal(5,4)").alias("risk_weight"),
             F.col("default_probability").cast("decimal(5,4)").alias("default_probability"))
    s = users["credit_score"]
    joined = users.join(F.broadcast(bands), s.between(bands["min_score"], bands["max_score"]), "left")
    code, weight, prob = NO_SCORE_BAND
    no_score = s.isNull()
    return joined.select(
        F.col("id").alias("user_id"), "credit_score",
        F.when(no_score, F.lit(code)).otherwise(F.col("tier_code")).alias("tier_code"),
        F.when(no_score, F.lit(weight).cast("decimal(5,4)")).otherwise(F.col("risk_weight")).alias("risk_weight"),
        F.when(no_score, F.lit(prob).cast("decimal(5,4)")).otherwise(F.col("default_probability"))
        .alias("default_probability"),
    )
