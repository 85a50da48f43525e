from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.jobs.dashboard import (
    PANELS,
    Dashboard,
    read_panel,
    refresh_dashboard,
    compute_panel,
)
from duebook.plans.parallel import run_concurrently
from duebook.queries.period import ANNUAL_PENALTY_RATE, AS_OF, FINANCIAL_YEAR
from duebook.sources.schemas import SchemaError
from duebook.sources.tables import Tables
from tests.support import to_multiset, by_key, stopped_at_commit


def make_dashboard(inputs, **filter_overrides):
    return Dashboard(
        inputs, replace(FINANCIAL_YEAR, **filter_overrides), AS_OF, ANNUAL_PENALTY_RATE
    )


def test_refresh_replaces_panels_only_on_successful_commit(spark, sample_dir, out):
    first, second = (
        make_dashboard(Tables(spark, sample_dir), companies=[company_id])
        for company_id in (1, 2)
    )
    refresh_dashboard(first, out)
    with stopped_at_commit():
        refresh_dashboard(second, out)
    published = run_concurrently(
        spark, lambda name: to_multiset(read_panel(spark, out, name, 1)), PANELS
    )
    assert published == run_concurrently(
        spark, lambda name: to_multiset(compute_panel(first, name)), PANELS
    )

    refresh_dashboard(second, out)
    assert read_panel(spark, out, "message_log", 1).isEmpty()
    assert not read_panel(spark, out, "message_log", 2).isEmpty()


def test_input_schemas_are_validated_before_writing(tables, out):
    inputs = tables()
    pq.write_table(
        pa.table({"id": ["1"], "response": ["x"]}), inputs.path("delivery_attempts")
    )
    with pytest.raises(
        SchemaError, match="id is string, not bigint.*id_message_del is missing"
    ):
        refresh_dashboard(make_dashboard(inputs), out)
    assert not Path(out).exists()


def test_tag_and_country_names_use_locale_fallback(tables):
    tag_names = {
        "a": '{"en_US": "ABN Not Active"}',
        "b": '{"en_US": null, "en_AU": "ABN Not Active"}',
        "c": '{"en_US": "Dormant", "en_AU": "ABN Not Active"}',
        "d": '{"en_US": "ABN Not Active"} and more',
    }
    vendor = {"company_id": 1, "sanitized_vat": "1", "name": "Example", "country_id": 9}
    inputs = tables(
        lookups=[
            *(
                {"kind": "tag", "code": code, "name": name}
                for code, name in tag_names.items()
            ),
            {"kind": "country", "id": 9, "name": '{"fr_FR": "Fidji", "en": "Fiji"}'},
        ],
        partners=[
            {**vendor, "id": 1, "tag_codes": ["a", "a", "b", None]},
            {**vendor, "id": 2, "tag_codes": ["c", "d"]},
            {**vendor, "id": 3, "tag_codes": ["b"], "name": None, "country_id": None},
        ],
    )
    dashboard = make_dashboard(inputs)
    assert by_key(dashboard.tagged_vendor_count(), "tag", "vendor_count") == {
        "ABN Not Active": 1
    }
    vendor_details = to_multiset(
        dashboard.tagged_vendor_detail(), "partner_id", "country"
    )
    assert vendor_details == to_multiset([(1, "Fiji"), (1, "Fiji"), (3, None)])
