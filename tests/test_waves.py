"""Tests for migrating companies in sequential waves."""

from __future__ import annotations

from duebook.jobs.migration import migrate_in_waves
from duebook.sources.outputs import Output
from tests.support import to_multiset, by_key, make_record, stopped_at_commit
from tests.test_keyed_table import rows_below
from tests.test_migration import make_spec_table

SPECS = {
    "shared": {"normal_mapping": {"v": "v"}},
    "owned": {"normal_mapping": {"v": "v"}, "filter_by_company": True},
}
ROWS = [
    *(make_record("res_company", company_id, {}) for company_id in (10, 9, 9, 100)),
    make_record("res_company", 1, {}, db="b"),
    make_record("shared", 1, {"v": 1}),
    make_record("shared", 1, {"v": "1"}, "new"),
    make_record("shared", 2, {}),
    make_record("shared", 2, {}, "new"),
    make_record("shared", 1, {"v": 1}, db="without companies"),
    *(
        make_record("owned", record_id, {"v": "new", "company_id": 9})
        for record_id in (1, 1, 500)
    ),
    make_record("owned", 2, {"v": "stored", "company_id": 10}),
    make_record("owned", 3, {"v": "of nobody", "company_id": 77}),
    *(
        make_record("owned", record_id, {"v": "stored"}, "new")
        for record_id in range(100)
    ),
]
# Columns: database, wave, table, company, inserted, changed, identical, untouched, row_count.
EXPECTED_REPORT = [
    ("a", 1, "shared", 9, 0, 1, 1, 0, 2),
    ("a", 2, "shared", 10, 0, 0, 2, 0, 2),
    ("a", 3, "shared", 100, 0, 0, 2, 0, 2),
    ("a", 1, "owned", 9, 1, 1, 0, 99, 101),
    ("a", 2, "owned", 10, 0, 0, 1, 100, 101),
    ("a", 3, "owned", 100, 0, 0, 0, 101, 101),
    ("b", 1, "shared", 1, 0, 0, 0, 0, 0),
    ("b", 1, "owned", 1, 0, 0, 0, 0, 0),
]


def test_interrupted_waves_commit_exactly_once_and_write_only_changed_rows(
    spark, frame, out
):
    job_args = frame("db_dumps", *ROWS), make_spec_table(spark, SPECS), out
    with stopped_at_commit(within="-wave1-"):
        migrate_in_waves(*job_args)
    assert Output(spark, out).read("records").count() == 102
    with stopped_at_commit(within="-wave2-", after=True):
        migrate_in_waves(*job_args)
    migrate_in_waves(*job_args)
    output = migrate_in_waves(*job_args)

    assert to_multiset(output.read_appended("report")) == to_multiset(EXPECTED_REPORT)
    assert [rows_below(version.path("records")) for version in output.versions()] == [
        102,
        4,
        1,
        0,
    ]
    shared_df = output.read("records").filter("table_name = 'shared'")
    assert by_key(shared_df, "id", "definition") == {1: '{"v":1}', 2: '{"v":null}'}

    records_before_compaction = to_multiset(output.read("records"))
    output.compact()
    output.expire()
    assert (
        sum(rows_below(version.path("records")) for version in output.versions()) == 103
    )
    assert to_multiset(output.read("records")) == records_before_compaction
    assert to_multiset(
        migrate_in_waves(*job_args).read_appended("report")
    ) == to_multiset(EXPECTED_REPORT)
