"""Predict the cancellation risk of newly bound auto policy terms.

The model is a logistic regression on features known at term inception: pay plan, new business or renewal,
and premium per vehicle. Scores are probabilities, so they can be summed as well as ranked.
"""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.policy_fields import (
    IS_COMMITTED,
    IS_NEW_BUSINESS,
    first_selected_plan_name,
)
from bordereau.sources.scratch import materialize, new_scratch_path
from bordereau.sources.tables import read_tables

FEATURES = (
    "pay_plan",
    "txn_type",
    "log_premium_per_vehicle",
    "log_vehicles",
    "is_unpriced",
)

# The features have only a few dozen distinct values in total, so hash collisions are rare.
_NUM_HASH_FEATURES = 1024
_DEFAULT_RISK = 0.5


def build_term_features(versions_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Return one row per auto term with the features of its opening version and a ``cancelled`` label."""
    is_opening_txn = (
        f"({IS_NEW_BUSINESS} OR txn_type = 'Renewal') AND effective_date IS NOT NULL"
    )
    opening_struct = """struct(txn_number IS NULL AS is_unnumbered, txn_number, policy_ref,
                        effective_date, txn_type, annual_premium, pay_plan)"""
    terms_df = (
        versions_df.where(
            f"{IS_COMMITTED} AND product = 'Personal Auto' AND policy_number IS NOT NULL"
        )
        .where(f"{is_opening_txn} OR txn_type = 'Cancellation'")
        .withColumn("pay_plan", first_selected_plan_name(versions_df))
        .groupBy("policy_number")
        .agg(
            F.expr(f"min({opening_struct}) FILTER (WHERE {is_opening_txn}) AS opening"),
            F.expr("bool_or(txn_type = 'Cancellation') AS cancelled"),
        )
        .where("opening IS NOT NULL")
        .select("policy_number", "cancelled", "opening.*")
    )
    vehicle_counts_df = vehicles_df.groupBy("policy_ref").agg(
        F.expr("count(DISTINCT unit_id) AS vehicles")
    )
    return terms_df.join(vehicle_counts_df, "policy_ref", "left").selectExpr(
        "policy_number",
        "effective_date",
        "cancelled",
        "pay_plan",
        "txn_type",
        "coalesce(ln(double(annual_premium) / greatest(vehicles, 1)), 0) AS log_premium_per_vehicle",
        "ln(greatest(vehicles, 1)) AS log_vehicles",
        "(annual_premium > 0) IS NOT TRUE AS is_unpriced",
    )


def fit_risk_model(terms_df: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``build_term_features``.

    Feature hashing avoids an extra pass to index categories and handles unseen ones.
    """
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        LogisticRegression(family="binomial", regParam=0.005, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        terms_df.withColumn("label", F.expr("double(cancelled)"))
    )


def score_terms(model: PipelineModel, terms_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column with each term's predicted cancellation probability."""
    return model.transform(terms_df).select(
        *terms_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def cancellation_risk_model(
    spark: SparkSession,
    source: str,
    train_before: date = date(2024, 9, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on terms effective before ``train_before`` and score the rest to prioritize retention calls.

    Each run saves its model to a new directory under ``target`` and scores with the saved copy. If the training
    set is empty, no model is fitted and every term gets a risk of 0.5.
    """
    terms_df = materialize(
        build_term_features(*read_tables(spark, source, "policy_versions", "vehicles"))
    )
    is_training_row = F.col("effective_date") < train_before
    if terms_df.where(is_training_row).isEmpty():
        scored_df = terms_df.withColumn("risk", F.lit(_DEFAULT_RISK))
    else:
        path = f"{target or new_scratch_path(spark, 'models')}/cancellation_risk-{train_before}-{uuid.uuid4().hex}"
        fit_risk_model(terms_df.where(is_training_row)).save(path)
        scored_df = score_terms(
            PipelineModel.load(path), terms_df.where(~is_training_row)
        )
    return scored_df.select("policy_number", "effective_date", "cancelled", "risk")
