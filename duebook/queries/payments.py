"""Reports on invoice payment times and late-payment costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.risk import train_late_payment_model
from duebook.operators import aging, interest, ledger
from duebook.plans.lineage import new_work_folder_path
from duebook.queries.period import AS_OF, FINANCIAL_YEAR, MODEL_CUTOFF, MONTH_ENDS
from duebook.sources.tables import Tables


def _load_late_moves(tables: Tables) -> DataFrame:
    return interest.find_late_moves(
        tables.moves,
        tables.vouchers,
        tables.partners,
        tables.orders,
        FINANCIAL_YEAR,
        AS_OF,
    )


def interest_accrual_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late-payment interest by company, currency and accrual month."""
    tables = Tables(spark, data_dir)
    return interest.interest_accrual_by_month(
        _load_late_moves(tables), tables.lookup("rate"), tables.lookup("currency")
    )


def vendor_interest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by interest owed to them, per company and currency."""
    tables = Tables(spark, data_dir)
    return interest.vendor_interest_ranking(
        _load_late_moves(tables), tables.lookup("rate"), tables.lookup("currency")
    )


def payment_aging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aging buckets of open invoices as of each month end in the financial year."""
    tables = Tables(spark, data_dir)
    return aging.payment_aging_history(tables.messages, tables.invoices, MONTH_ENDS)


def payment_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper quantiles of days to payment for each legal entity."""
    tables = Tables(spark, data_dir)
    return aging.payment_time_quantiles(tables.messages, tables.invoices)


def message_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile e-invoices pushed to the ERP with ledger entries.

    Each is classified as missing, duplicated, mismatched or matched.
    """
    tables = Tables(spark, data_dir)
    return ledger.message_ledger_reconcile(
        tables.messages, tables.deliveries, tables.invoices, tables.moves
    )


def late_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent invoice is not paid within the payment term."""
    output_dir = new_work_folder_path(spark, "late-payment-model")
    return train_late_payment_model(
        Tables(spark, data_dir), output_dir, MODEL_CUTOFF
    ).read("scores")
