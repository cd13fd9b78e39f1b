"""Market data: snapshots, as-of rate lookups, USD conversion and loan enrichment.

The market feed is a lookup of a few hundred rows per series that does not grow
with the loan book (one row per currency, benchmark or tier and date). Lookups
derived from it are broadcast; the per-series snapshot is bounded by the number
of codes, and the as-of join is an equi join on currency and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date, credit_tier


def latest_snapshot(rates: DataFrame, as_of, series_col: str = "series") -> DataFrame:
    """Every row of each series at that series' latest ``effective_date`` on or before ``as_of``.

    Repeated rows count once. Codes missing on that date simply have no row.
    """
    day = F.lit(as_date(as_of))
    eligible = rates.where(F.col("effective_date") <= day).dropDuplicates()
    latest = eligible.groupBy(series_col).agg(F.max("effective_date").alias("_snap"))
    return eligible.join(
        F.broadcast(latest),
        (eligible[series_col] == latest[series_col]) & (eligible["effective_date"] == latest["_snap"]),
        "left_semi",
    )


def fx_snapshot(rates: DataFrame, as_of) -> DataFrame:
    """``code -> fx_rate`` at the latest fx date on or before ``as_of`` (quote units per USD)."""
    fx = rates.where((F.col("series") == "fx") & (F.col("base_currency") == "USD"))
    snap = latest_snapshot(fx, as_of)
    return snap.groupBy(F.col("code").alias("currency_code")).agg(F.max("rate").alias("fx_rate"))


def with_fx_rate(df: DataFrame, fx: DataFrame, currency_col: str = "currency_code") -> DataFrame:
    """Attach ``fx_rate``: 1 for USD or a null currency, the snapshot rate otherwise, null if absent."""
    lookup = fx.select(F.col("currency_code").alias("_fx_code"), F.col("fx_rate").alias("_fx_rate"))
    joined = df.join(F.broadcast(lookup), df[currency_col] == lookup["_fx_code"], "left")
    cur = F.col(currency_col)
    rate = F.when(cur.isNull() | (cur == "USD"), F.lit(1).cast("decimal(15,6)")).otherwise(F.col("_fx_rate"))
    return joined.withColumn("fx_rate", rate.cast("decimal(15,6)")).drop("_fx_code", "_fx_rate")


def usd_amount(amount_col: str = "principal_amount", rate_col: str = "fx_rate"):
    """``round(amount / rate, 2)``; the amount is unchanged when the rate is 1, null or zero."""
    amount = F.col(amount_col)
    rate = F.col(rate_col)
    converted = F.round(F.try_divide(amount, rate), 2)
    keep = rate.isNull() | (rate == 0) | (rate == 1)
    return F.when(keep, amount).otherwise(converted).cast("decimal(15,2)")


def convert_to_usd(loans: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """Principal in USD at the latest fx snapshot, with a MISSING_FX_RATE warning where needed."""
    out = with_fx_rate(loans, fx_snapshot(rates, as_of))
    cur = F.col("currency_code")
    warning = F.when(cur.isNotNull() & (cur != "USD") & F.col("fx_rate").isNull(), F.lit("MISSING_FX_RATE"))
    return out.withColumn("amount_usd", usd_amount()).withColumn("warning", warning)


def rate_as_of(df: DataFrame, rates: DataFrame, date_col: str, currency_col: str = "currency_code") -> DataFrame:
    """As-of join: the fx rate in force on each row's date (latest ``effective_date`` on or before it).

    The small rate table is filled forward to one row per currency and day, up to its last date; rows after that
    take its rate. So the big side needs an equi join on currency and day only.
    Adds ``fx_rate`` and ``rate_date``; USD gives 1 and a null date, whatever the row's date.
    """
    fx = (rates.where((F.col("series") == "fx") & (F.col("base_currency") == "USD"))
          .select("code", "effective_date", "rate").dropDuplicates(["code", "effective_date"]))
    last = fx.agg(F.max("effective_date").alias("_last"))
    until = F.date_sub(F.lead("effective_date").over(Window.partitionBy("code").orderBy("effective_date")), 1)
    spans = fx.withColumn("_until", until).crossJoin(last)
    days = spans.select(F.col("code").alias("_code"), F.col("effective_date").alias("_from"), F.col("rate").alias("_rate"),
                        F.explode(F.sequence("effective_date", F.coalesce("_until", "_last"))).alias("_day"))
    dated = df.crossJoin(F.broadcast(last))  # one row
    joined = dated.join(days, (F.col(currency_col) == F.col("_code")) & (F.least(F.to_date(date_col), "_last") == F.col("_day")), "left")
    joined = joined.withColumn("_dated", F.col(date_col).isNotNull())
    is_usd = F.col(currency_col) == "USD"
    found = F.when(F.col("_dated"), F.col("_rate"))
    return joined.select(
        *df.columns,
        F.when(is_usd, F.lit(1)).otherwise(found).cast("decimal(15,6)").alias("fx_rate"),
        F.when(~is_usd & F.col("_dated"), F.col("_from")).alias("rate_date"),
    )


def enrich_loans(loans: DataFrame, users: DataFrame, products: DataFrame, rates: DataFrame, as_of,
                 benchmark_code: str = "PRIME") -> DataFrame:
    """Category, borrower tier, credit spread, benchmark and effective rate per loan."""
    snap = latest_snapshot(rates, as_of)
    spreads = snap.where(F.col("series") == "spread").groupBy(
        F.col("code").alias("_tier"), F.col("category").alias("_cat")
    ).agg(F.max("rate").alias("_bps"))
    bench = snap.where((F.col("series") == "benchmark") & (F.col("code") == benchmark_code)).agg(
        F.max("rate").alias("_bench"))
    cats = products.select(F.col("product_code").alias("_pc"), F.col("category").alias("_pcat")).dropDuplicates(["_pc"])
    scores = users.select(F.col("id").alias("_uid"), F.col("credit_score").alias("_score"))
    out = (
        loans.join(cats, loans["product_code"] == F.col("_pc"), "left")
        .join(scores, loans["borrower_id"] == F.col("_uid"), "left")
        .withColumn("product_category", F.coalesce(F.col("_pcat"), F.lit("personal")))
        .withColumn("credit_tier", credit_tier(F.col("_score"), upper=True))
    )
    out = out.join(F.broadcast(spreads), (F.col("credit_tier") == F.col("_tier"))
                   & (F.col("product_category") == F.col("_cat")), "left")
    out = out.crossJoin(F.broadcast(bench))
    spread = F.coalesce(F.col("_bps"), F.lit(0)).cast("int")
    return out.select(
        F.col("id").alias("loan_id"), "product_category", "credit_tier",
        spread.alias("spread_bps"), F.lit(benchmark_code).alias("benchmark_code"),
        F.coalesce(F.col("_bench"), F.lit(0)).cast("decimal(10,4)").alias("benchmark_rate"),
        F.col("interest_rate"),
        (F.col("interest_rate") + spread.cast("decimal(10,2)") / F.lit(100)).cast("decimal(8,2)").alias("effective_rate"),
    )


def market_reference(products: DataFrame) -> DataFrame:
    """Selectable codes: active products, then the credit tiers in display order."""
    tiers = products.sparkSession.createDataFrame(
        [("EXCELLENT", "Excellent", 1), ("GOOD", "Good", 2), ("FAIR", "Fair", 3), ("POOR", "Poor", 4),
         ("NO_SCORE", "No Score", 5)],
        "code string, name string, display_order int",
    )
    prods = products.where(F.col("is_active")).select(
        F.lit("product").alias("kind"), F.col("product_code").alias("code"),
        F.col("product_name").alias("name"), F.lit(None).cast("int").alias("display_order"))
    return prods.unionByName(tiers.select(F.lit("tier").alias("kind"), "code", "name", "display_order"))

