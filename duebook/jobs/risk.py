"""Jobs that train the late-payment model and score later invoices with it."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from duebook.operators import risk
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, Version
from duebook.sources.tables import Tables


def train_late_payment_model(tables: Tables, out: str, cutoff: date) -> Version:
    """Train on invoices settled before `cutoff`, and score those received on or after it.

    Publishes the `model`, the `scores` and their evaluation metrics in `quality`.
    """
    features = materialize(
        risk.build_invoice_features(tables.invoices, tables.messages)
    )
    model = risk.train(features, cutoff)
    with Output(tables.spark, out).new_version() as version:
        model.save(version.path("model"))
        version.write("scores", risk.score(model, features, cutoff))
        version.write("quality", risk.evaluate_scores(version.read("scores")))
    return version


def score_invoices(tables: Tables, model_version: Version, since: date) -> DataFrame:
    """Score the invoices received on or after `since` with a published model."""
    model = PipelineModel.load(model_version.path("model"))
    return risk.score(
        model, risk.build_invoice_features(tables.invoices, tables.messages), since
    )
