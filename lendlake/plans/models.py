"""Default-probability model: learn from settled loans, score active loans.

A Spark ML pipeline (imputation, one-hot codes, assembled features, logistic
regression) trains on settled loans whose id does not end in 0; loans whose
id ends in 0 are held out and scored the same way to report the area under the
ROC curve. Features are the loan's terms, product category, currency, creation
month and the borrower's credit score and region - never its status, balance or
any later version. The fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import clean
from lendlake.plans.common import current_loans, current_users, sources
from lendlake.sources.sinks import cut_lineage, fresh_folder

NUMERIC = ["principal", "rate", "term", "score", "created_month", "score_missing"]
CODES = ["category", "currency_code", "region_code"]


def model_features(loans: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), F.col("credit_score").alias("_score"), "region_code")
    p = products.select(F.col("product_code").alias("_pc"), "category")
    j = loans.join(u, loans["borrower_id"] == u["_uid"], "left").join(p, F.col("product_code") == F.col("_pc"), "left")
    st = clean("status")
    return j.select(
        F.col("id").alias("loan_id"), st.alias("status"),
        F.col("principal_amount").cast("double").alias("principal"),
        F.col("interest_rate").cast("double").alias("rate"),
        F.col("term_months").cast("double").alias("term"),
        F.col("_score").cast("double").alias("score"),
        F.col("_score").isNull().cast("double").alias("score_missing"),
        (F.year("created_at") * 12 + F.month("created_at")).cast("double").alias("created_month"),
        F.coalesce("category", F.lit("none")).alias("category"),
        F.coalesce("currency_code", F.lit("none")).alias("currency_code"),
        F.coalesce("region_code", F.lit("none")).alias("region_code"),
        F.when(st == "defaulted", 1.0).when(st == "paid_off", 0.0).alias("label"),
    )


def default_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CODES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CODES], outputCols=[f"{c}_v" for c in CODES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + [f"{c}_v" for c in CODES],
                                outputCol="features", handleInvalid="keep")
    # Logistic regression: one distributed pass per iteration, features standardised internally.
    logit = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, logit])


def held_out():
    """Loans whose id ends in 0 are held out of training."""
    return (F.col("loan_id") % 10) == 0


def train_default_model(spark: SparkSession, base: str, model_path: str | None = None):
    """Fit on settled training loans, save the model, and return it with the features of all loans."""
    src = sources(spark, base)
    feats = cut_lineage(model_features(
        current_loans(src, ["id", "updated_at", "borrower_id", "product_code", "principal_amount", "interest_rate",
                            "term_months", "currency_code", "created_at", "status"]),
        current_users(src, ["id", "updated_at", "credit_score", "region_code"]), src.loan_product))
    settled = feats.where(F.col("label").isNotNull())
    model = default_pipeline().fit(settled.where(~held_out()))
    path = model_path or fresh_folder(spark, "default_model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path), feats


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    return scored.select("loan_id", vector_to_array("probability")[1].alias("default_probability"))


def default_probability_model(spark: SparkSession, base: str) -> DataFrame:
    """Default probability of every active loan from the saved model."""
    model, feats = train_default_model(spark, base)
    return score(model, feats.where(F.col("status") == "active"))


def default_model_auc(spark: SparkSession, base: str) -> DataFrame:
    """Held-out area under the ROC curve of the default model, with the held-out label counts."""
    model, feats = train_default_model(spark, base)
    settled = feats.where(F.col("label").isNotNull() & held_out())
    test = model.transform(settled)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(test) if test.take(1) else None
    return settled.agg(F.count_if(F.col("label") == 1).alias("defaulted"),
                       F.count_if(F.col("label") == 0).alias("paid_off")).withColumn("auc", F.lit(auc))
