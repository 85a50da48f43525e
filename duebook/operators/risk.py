"""Predict at receipt time whether an invoice will be paid late.

The model is a regularized logistic regression over hashed features. Feature hashing keeps the
model size fixed regardless of sender cardinality and avoids maintaining a sender vocabulary.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    dayname,
    lit,
    log10,
    min_by,
    struct,
    tanh,
    when,
)

from duebook.functions.text import extract_abn, or_default
from duebook.functions.times import days, timestamp_literal
from duebook.operators.aging import PAYMENT_TERM_DAYS
from duebook.operators.messages import rename_invoice_keys, rename_message_keys

FEATURES = ("entity", "sender", "currency", "document_type", "weekday", "size", "term")
NUM_HASHED_FEATURES = 2**16

# L2 prior strength, in invoices. Regularization weakens as the training set grows.
PRIOR_STRENGTH = 4.0
MAX_ITERATIONS = 15

# Amounts and terms are centred on these values, so a missing value is treated as typical.
TYPICAL_AMOUNT = 500.0
TYPICAL_TERM_DAYS = 20


def build_invoice_features(invoices: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each invoice's features at receipt time and its `paid_late` label (null if unpaid).

    The entity and sender come from the first message that contained the invoice.
    """
    parties = struct(
        col("legal_entity_id").cast("string").alias("entity"),
        extract_abn("sender_value").alias("sender"),
    )
    first_message = (
        rename_message_keys(messages)
        .groupBy("invoice_id")
        .agg(min_by(parties, "message_id").alias("parties"))
    )
    received_at = col("access_point_received_date")
    paid_at = col("erp_date_paid")
    amount = F.abs("total_invoice_amount").cast("double")
    term_days = datediff("payment_due_date", received_at.cast("date"))
    return (
        rename_invoice_keys(invoices)
        .filter(received_at.isNotNull())
        .join(first_message, "invoice_id", "left")
        .select(
            "invoice_id",
            received_at.alias("received_at"),
            paid_at.alias("paid_at"),
            (paid_at > received_at + days(PAYMENT_TERM_DAYS)).alias("paid_late"),
            "parties.*",
            col("currency_code").alias("currency"),
            "document_type",
            dayname(received_at.cast("date")).alias("weekday"),
            log10((amount + 1) / TYPICAL_AMOUNT).alias("size"),
            tanh(term_days / TYPICAL_TERM_DAYS - 1).alias("term"),
        )
    )


def train(features: DataFrame, cutoff: date) -> PipelineModel:
    """Fit the model on invoices that were both received and paid before `cutoff`."""
    before_cutoff = (col("received_at") < timestamp_literal(cutoff)) & (
        col("paid_at") < timestamp_literal(cutoff)
    )
    label = col("paid_late").cast("long").alias("label")
    history = features.filter(before_cutoff).select(*FEATURES, label)
    # Laplace smoothing: add one example with null features per class, so the fit is well defined
    # even when the history is empty or contains a single class.
    smoothing_rows = features.sparkSession.range(0, 2, 1, 1).toDF("label")
    training_df = history.unionByName(smoothing_rows, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / training_df.count(),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score(model: PipelineModel, features: DataFrame, since: date) -> DataFrame:
    """Predict the late-payment `risk` of each invoice received on or after `since`."""
    predictions = model.transform(
        features.filter(col("received_at") >= timestamp_literal(since))
    )
    # Round for reproducibility: later digits depend on the order in which gradients are summed.
    probability = F.round(vector_to_array("probability")[1], 6)
    return predictions.select("invoice_id", "paid_late", probability.alias("risk"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics comparing the scores with the labels known so far."""
    label = col("paid_late").cast("double")
    labeled_df = scores.filter(label.isNotNull()).select("risk", label.alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled_df)
    has_both_classes = or_default(F.min(label) < F.max(label), False)
    return scores.agg(
        count("*").alias("scored"),
        count(label).alias("settled"),
        avg(label).alias("late_share"),
        avg((col("risk") - label) ** 2).alias("brier_score"),
        when(has_both_classes, lit(auc)).alias("area_under_roc"),
    )
