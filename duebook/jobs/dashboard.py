"""Define the thirteen e-invoice dashboard panels and publish them for all companies at once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from duebook.operators import aging, interest, ledger, messages, vendors
from duebook.operators.selection import Selection
from duebook.plans.keyed import union_all
from duebook.plans.parallel import run_concurrently
from duebook.sources.outputs import Output, Version
from duebook.sources.tables import Tables

INPUT_TABLES = (
    "messages",
    "deliveries",
    "delivery_attempts",
    "invoices",
    "ledger_moves",
    "vouchers",
    "partners",
    "purchase_orders",
    "identities",
    "lookups",
)


@dataclass(frozen=True)
class Dashboard:
    """Input tables and settings for the panels. Each method returns one panel's unsorted rows."""

    tables: Tables
    selection: Selection
    as_of: date
    annual_penalty_rate: Decimal

    def message_log(self) -> DataFrame:
        t = self.tables
        return messages.message_log(
            t.messages, t.deliveries, t.invoices, self.selection
        )

    def accepted_detail(self) -> DataFrame:
        t = self.tables
        return messages.accepted_detail(
            t.messages, t.deliveries, t.invoices, self.selection
        )

    def rejected_detail(self) -> DataFrame:
        t = self.tables
        return messages.rejected_detail(t.messages, t.deliveries, self.selection)

    def delivery_failed_detail(self) -> DataFrame:
        t = self.tables
        return messages.delivery_failed_detail(
            t.messages, t.deliveries, t.attempts, t.invoices, self.selection
        )

    def accepted_count(self) -> DataFrame:
        t = self.tables
        return messages.accepted_count(t.messages, t.invoices, self.selection)

    def rejected_count(self) -> DataFrame:
        t = self.tables
        return messages.rejected_count(
            t.messages, t.deliveries, t.invoices, self.selection
        )

    def delivery_failed_count(self) -> DataFrame:
        t = self.tables
        return messages.delivery_failed_count(
            t.messages, t.deliveries, t.invoices, self.selection
        )

    def payment_aging(self) -> DataFrame:
        t = self.tables
        return aging.payment_aging(t.messages, t.invoices, self.selection, self.as_of)

    def late_payment_flat_penalty(self) -> DataFrame:
        t = self.tables
        return aging.late_payment_flat_penalty(
            t.messages, t.invoices, self.selection, self.as_of, self.annual_penalty_rate
        )

    def ledger_invoice_log(self) -> DataFrame:
        t = self.tables
        users = t.identities("user")
        currencies = t.lookup("currency")
        return ledger.ledger_invoice_log(
            t.moves, t.partners, t.vouchers, t.orders, users, currencies, self.selection
        )

    def late_payment_daily_interest(self) -> DataFrame:
        t = self.tables
        late_moves = interest.find_late_moves(
            t.moves, t.vouchers, t.partners, t.orders, self.selection, self.as_of
        )
        return interest.late_payment_daily_interest(
            late_moves, t.lookup("rate"), t.orders, t.lookup("currency")
        )

    def tagged_vendor_count(self) -> DataFrame:
        t = self.tables
        return vendors.tagged_vendor_count(t.partners, t.lookup("tag"), self.selection)

    def tagged_vendor_detail(self) -> DataFrame:
        t = self.tables
        return vendors.tagged_vendor_detail(
            t.partners, t.lookup("tag"), t.lookup("country"), self.selection
        )


@dataclass(frozen=True)
class Panel:
    """Configuration for building, displaying and totalling a panel.

    In `order`, a '-' prefix sorts descending, and nulls sort as the greatest value. The order ends
    with a key column to avoid skew when many rows share a sort value. `count` is the column shown
    on a tile, and `hidden` columns are used only for sorting.
    """

    rows: Callable[[Dashboard], DataFrame]
    company: str
    order: tuple[str, ...] = ()
    count: str | None = None
    hidden: tuple[str, ...] = ()

    def sort_keys(self) -> list[Column]:
        return [
            desc_nulls_first(name[1:]) if name.startswith("-") else asc_nulls_last(name)
            for name in self.order
        ]


_ENTITY = "legal_entity_id"
_COMPANY = "company_id"
_NEWEST_FIRST = ("-created_date_time", "message_id", "delivery_id")

PANELS = {
    panel.rows.__name__: panel
    for panel in (
        Panel(Dashboard.message_log, _ENTITY, _NEWEST_FIRST, hidden=("delivery_id",)),
        Panel(
            Dashboard.accepted_detail, _ENTITY, _NEWEST_FIRST, hidden=("delivery_id",)
        ),
        Panel(
            Dashboard.rejected_detail,
            _ENTITY,
            _NEWEST_FIRST,
            hidden=("created_date_time", "delivery_id"),
        ),
        Panel(
            Dashboard.delivery_failed_detail,
            _ENTITY,
            _NEWEST_FIRST,
            hidden=("created_date_time",),
        ),
        Panel(
            Dashboard.late_payment_flat_penalty,
            _ENTITY,
            ("-received_local", "message_id"),
        ),
        Panel(Dashboard.ledger_invoice_log, _COMPANY, ("-invoice_date", "move_id")),
        Panel(Dashboard.late_payment_daily_interest, _COMPANY, ("-due_at", "move_id")),
        Panel(Dashboard.tagged_vendor_detail, _COMPANY, ("name", "tag", "partner_id")),
        Panel(Dashboard.accepted_count, _ENTITY, count="accepted_count"),
        Panel(Dashboard.rejected_count, _ENTITY, count="rejected_count"),
        Panel(Dashboard.delivery_failed_count, _ENTITY, count="delivery_failed_count"),
        Panel(
            Dashboard.payment_aging, _ENTITY, (_ENTITY, "bucket"), count="invoice_count"
        ),
        Panel(Dashboard.tagged_vendor_count, _COMPANY, count="vendor_count"),
    )
}

# These panels filter or aggregate a detail panel, so a refresh reads that panel's output back
# instead of repeating its joins.
DERIVED_PANELS = (
    "accepted_detail",
    "rejected_count",
    "delivery_failed_count",
    "payment_aging",
    "tagged_vendor_count",
)


def compute_panel(dashboard: Dashboard, name: str) -> DataFrame:
    """Compute one panel from the input tables, sorted in display order."""
    panel = PANELS[name]
    df = panel.rows(dashboard)
    return df.orderBy(*panel.sort_keys()).drop(*panel.hidden) if panel.order else df


def _build_derived_panels(
    version: Version, report_filter: Selection
) -> dict[str, DataFrame]:
    """Build the `DERIVED_PANELS` from the detail panels already written to `version`."""

    def count_by_entity(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
        return df.groupBy(_ENTITY, *keys).agg(F.count("*").alias(count_column))

    message_log = version.read("message_log")
    penalties = version.read("late_payment_flat_penalty")
    accepted = messages.filter_by_state(message_log, messages.ACCEPTED)
    tagged_vendors = version.read("tagged_vendor_detail")
    return {
        "accepted_detail": accepted.select(*messages.ACCEPTED_COLUMNS),
        "rejected_count": count_by_entity(
            messages.filter_by_state(message_log, messages.REJECTED), "rejected_count"
        ),
        "delivery_failed_count": count_by_entity(
            message_log.filter(~col("delivered")), "delivery_failed_count"
        ),
        "payment_aging": count_by_entity(penalties, "invoice_count", "bucket"),
        "tagged_vendor_count": vendors.count_tagged_vendors(
            tagged_vendors, report_filter
        ),
    }


def _write_panel(version: Version, name: str, df: DataFrame) -> None:
    panel = PANELS[name]
    # Rebalance by company to avoid small files and to split skewed partitions.
    rebalanced_df = df.hint("rebalance", panel.company)
    sorted_df = rebalanced_df.sortWithinPartitions(
        panel.company, *panel.sort_keys()[:1]
    )
    version.write(name, sorted_df.drop(*panel.hidden), partition_by=[panel.company])


def refresh_dashboard(dashboard: Dashboard, out: str) -> Version:
    """Validate the inputs, then publish all panels atomically, each partitioned by company."""
    spark = dashboard.tables.spark
    dashboard.tables.check(INPUT_TABLES)
    with Output(spark, out).new_version() as version:
        base_panels = (
            (name, PANELS[name].rows(dashboard))
            for name in PANELS
            if name not in DERIVED_PANELS
        )
        run_concurrently(
            spark, lambda panel: _write_panel(version, *panel), base_panels
        )
        derived_panels = _build_derived_panels(version, dashboard.selection)
        run_concurrently(
            spark,
            lambda name: _write_panel(version, name, derived_panels[name]),
            DERIVED_PANELS,
        )
    return version


def read_panel(spark: SparkSession, out: str, name: str, company_id: int) -> DataFrame:
    """Read one company's rows from a published panel, scanning only that company's partition."""
    return Output(spark, out).read(name).filter(col(PANELS[name].company) == company_id)


def summarize_panels(version: Version) -> DataFrame:
    """Return the row count, or the sum of tile counts, for each published panel and company."""
    counts = union_all(
        version.read(name).select(
            lit(name).alias("panel"),
            col(panel.company).alias("company_id"),
            (col(panel.count) if panel.count else lit(1)).alias("figure"),
        )
        for name, panel in PANELS.items()
    )
    return counts.groupBy("panel", "company_id").agg(F.sum("figure").alias("figure"))
