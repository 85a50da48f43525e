from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from duebook.cli import main
from duebook.jobs.risk import train_late_payment_model
from duebook.sources.outputs import Output
from duebook.sources.tables import Tables
from tests.support import to_multiset, by_key, read_stored_rows

CUTOFF = date(2025, 3, 1)


def is_recent(invoice):
    received_at = invoice["access_point_received_date"]
    return received_at is not None and received_at.date() >= CUTOFF


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return train_late_payment_model(Tables(spark, sample_dir), model_dir, CUTOFF)


def test_every_recent_invoice_is_scored_and_labelled(trained, sample_dir):
    expected = {
        row["id"]: row["erp_date_paid"]
        and row["erp_date_paid"] - row["access_point_received_date"]
        > timedelta(hours=120)
        for row in filter(is_recent, read_stored_rows(sample_dir, "invoices"))
    }
    assert by_key(trained.read("scores"), "invoice_id", "paid_late") == expected


def test_holdout_auc_meets_threshold_and_matches_reported_metric(trained):
    scores = trained.read("scores").collect()
    late_scores = [row.risk for row in scores if row.paid_late]
    on_time_scores = [row.risk for row in scores if row.paid_late is False]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in late_scores for b in on_time_scores
    )
    auc = u_statistic / (len(late_scores) * len(on_time_scores))
    assert auc >= 0.65
    assert trained.read("quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_saved_model_reproduces_scores(spark, trained, sample_dir, out):
    args = ["--data", sample_dir, "--model", trained.root, "--cutoff", str(CUTOFF)]
    main(["score-invoices", *args, "--out", out])
    assert to_multiset(Output(spark, out).read("scores")) == to_multiset(
        trained.read("scores")
    )


def test_scores_have_no_target_leakage(trained, sample_dir, tables, out):
    invoices = read_stored_rows(sample_dir, "invoices")
    for row in filter(is_recent, invoices):
        row.update(
            erp_date_paid=datetime(2024, 1, 1), erp_date_approved=None, paid_status="?"
        )
    modified_inputs = tables(
        invoices=invoices, messages=read_stored_rows(sample_dir, "messages")
    )
    scores_df = train_late_payment_model(modified_inputs, out, CUTOFF).read("scores")
    baseline_scores = by_key(trained.read("scores"), "invoice_id", "risk")
    assert by_key(scores_df, "invoice_id", "risk") == pytest.approx(baseline_scores)


def test_risk_is_50_percent_without_training_data(tables, out):
    inputs = tables(
        invoices=[{"id": 1, "access_point_received_date": datetime(2025, 4, 1)}]
    )
    scores_df = train_late_payment_model(inputs, out, CUTOFF).read("scores")
    assert by_key(scores_df, "invoice_id", "risk") == {1: pytest.approx(0.5)}
