"""Documents and records of any size, and numbers of any precision, are preserved exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import isnotnull

from duebook.functions import json_text as J
from duebook.functions import variants as V
from duebook.operators import tax
from duebook.operators.participants import participant_flatten
from duebook.operators.submission import extract_file_metadata, build_ledger_entries
from duebook.queries import catalog, invoices, migration, upgrade
from tests.support import by_key, make_dump_row, make_record, write_tables
from tests.test_supplier_invoice import NAMESPACE_PREFIX, parse_request, find_text

# Exceeds the maximum string length of Spark's JSON parser.
LARGE_STRING = "QUJD" * 6_250_000 + '"é\n'
NUMBERS_JSON = '{"z":10.00,"a":[0.12345678901234567890123456789012345678901,1e400]}'
PARTNER_JSON = (
    f'{{"name":{json.dumps(LARGE_STRING)},"figures":{NUMBERS_JSON},"price":10.00}}'
)


def make_landed_files(*bodies: str) -> list[dict]:
    defaults = {"feed": "invoice", "path": "a.json", "is_dir": False}
    return [{**defaults, "file_id": n, "body": body} for n, body in enumerate(bodies)]


@pytest.fixture(scope="module")
def dumps_dir(tmp_path_factory) -> str:
    identity_mapping = json.dumps({name: name for name in ("name", "figures", "price")})
    spec = f'{{"normal_mapping": {identity_mapping}, "default_field_mapping": {{"price": 10.00}}}}'
    # The third record is intentionally truncated.
    json_by_id = {1: "{}", 2: PARTNER_JSON, 3: PARTNER_JSON[:-1]}
    return write_tables(
        tmp_path_factory.mktemp("dumps"),
        db_dumps=[
            *(make_record("res_partner", *row) for row in json_by_id.items()),
            make_dump_row("column", "res_partner", "id", "integer", "old"),
        ],
        lookups=[{"id": 1, "kind": "mapping", "code": "res_partner", "spec": spec}],
    )


@pytest.mark.parametrize(
    "report",
    [migration.migrate_rows, migration.database_migrate, upgrade.table_cleanup],
)
def test_records_preserve_long_strings_and_exact_numbers(spark, dumps_dir, report):
    cells = by_key(report(spark, dumps_dir), "id", "cells")
    assert cells.keys() == {1, 2}
    values = dict(cells[2])
    name_is_intact = values.pop("name") == LARGE_STRING
    assert name_is_intact and values == {"figures": NUMBERS_JSON, "price": "10.00"}


def test_large_record_is_upserted_and_included_in_high_water_mark(spark, dumps_dir):
    assert by_key(migration.replace_by_id(spark, dumps_dir), "id", "action").keys() == {
        1,
        2,
    }
    assert catalog.id_high_water(spark, dumps_dir).first().max_id == 2


def test_large_attachment_is_exported_and_large_malformed_json_is_quarantined(
    spark, tables
):
    line = {"name": "long " * 100, "tax_percent": 10}
    body = json.dumps(
        {
            "ref": "\0" + "3",
            "attachments": [{"filedata": LARGE_STRING}],
            "line_items": [line],
        }
    )
    # Intentionally malformed: a missing brace and an invalid escape sequence.
    folder = tables(
        landed_files=make_landed_files(body, body[:-1], body.replace("\\n", "\\x"))
    ).folder
    failures = by_key(
        invoices.invoice_quarantine(spark, folder), "file_id", "exception"
    )
    assert failures == {1: "invalid_json", 2: "invalid_json"}
    lines = by_key(invoices.tax_enrich_lines(spark, folder), "name", "line_tax_code")
    assert lines == {line["name"]: "AUS_GST_10"}

    [row] = invoices.invoice_request_xml(spark, folder).collect()
    data = parse_request(row.request_xml).find(
        f"{NAMESPACE_PREFIX}Supplier_Invoice_Data"
    )
    is_intact = find_text(data, "Attachment_Data", "File_Content") == LARGE_STRING
    assert is_intact and find_text(data, "Invoice_Number") == "�3"


def test_enrichment_preserves_other_fields_verbatim(frame):
    body = (
        f'{PARTNER_JSON[:-1]},"line_items":[{{"quantity":1.50,"tax_percent":1e21}}]}}'
    )
    enriched_df = tax.enrich_with_tax(
        tax.validate_documents(frame("landed_files", *make_landed_files(body)))
    )
    prefix, _, added_fields = (
        enriched_df.select(tax.build_enriched_json())
        .first()[0]
        .partition(',"line_tax_percent"')
    )
    is_intact = prefix == body.removesuffix("}]}")
    assert is_intact and added_fields.startswith(
        f':"{10**21}","line_tax_code":"UNKNOWN"}}],'
    )


def test_request_amounts_avoid_scientific_notation_and_large_totals_keep_tax_code(
    spark, tables
):
    scan = '"voucher_id_ocr_data_scan_response":{"Invoice":{"TaxTotal":null}}'
    totals = (
        '"voucher_id_new_subtotal":1e30,"voucher_id_new_tax":1e29,"amount_tax":1.2e7'
    )
    line = f'{{"quantity":25E-4,"price_subtotal":0.{"3" * 41}}}'
    folder = tables(
        landed_files=make_landed_files(f'{{{scan},{totals},"line_items":[{line}]}}')
    ).folder
    [row] = invoices.invoice_request_xml(spark, folder).collect()
    data = parse_request(row.request_xml).find(
        f"{NAMESPACE_PREFIX}Supplier_Invoice_Data"
    )
    assert find_text(data, "Tax_Code_Data", "Tax_Rate_Data", "Tax_Amount") == "12000000"
    assert find_text(data, "Tax_Code_Data", "Tax_Code_Reference", "ID") == "AUS_GST_10"
    assert find_text(data, "Invoice_Line_Replacement_Data", "Quantity") == "0.0025"
    assert (
        find_text(data, "Invoice_Line_Replacement_Data", "Extended_Amount")
        == f"0.{'3' * 41}"
    )


def test_flattens_participants_from_large_directory_page(frame):
    match = {
        "participantID": {"value": "0151:7"},
        "entities": [{"geoInfo": LARGE_STRING}],
    }
    [row] = participant_flatten(
        frame("landed_files", *make_landed_files(json.dumps({"matches": [match]})))
    ).collect()
    assert (row.abn, row.geo_info == LARGE_STRING) == ("7", True)


# Synthetic values that are nested, need escaping, or could only be stored as a double.
LONG_NAME = 'Ä "quoted" \\ line\n' * 15
NESTED_JSON = f'{{"en_US":{json.dumps(LONG_NAME, ensure_ascii=False)},"sizes":[1e2,[{"9" * 1200}]]}}'


def make_documents_with_attachments(*fragments: str) -> list[str]:
    """Build three documents per fragment of JSON members, with 1 kB, 1.1 MB and 25 MB attachments."""
    attachments = [
        json.dumps([{"filedata": LARGE_STRING[-size:]}])
        for size in (1000, 1_100_000, 0)
    ]
    return [
        f'{{{text},"attachments":{attachment}}}'
        for text in fragments
        for attachment in attachments
    ]


def test_nested_values_are_independent_of_attachment_size(spark, tables):
    compact_json = json.dumps(
        {"en_US": LONG_NAME}, separators=(",", ":"), ensure_ascii=False
    )
    raw_names = [json.dumps({"en_US": LONG_NAME}), NESTED_JSON]
    bodies = make_documents_with_attachments(
        *(f'"ref":{n},"line_items":[{{"name":{n}}}]' for n in raw_names)
    )
    folder = tables(landed_files=make_landed_files(*bodies)).folder
    expected = dict(enumerate([compact_json] * 3 + [NESTED_JSON] * 3))
    assert (
        by_key(invoices.tax_enrich_lines(spark, folder), "file_id", "name") == expected
    )
    for row in invoices.invoice_request_xml(spark, folder).toLocalIterator():
        data = parse_request(row.request_xml).find(
            f"{NAMESPACE_PREFIX}Supplier_Invoice_Data"
        )
        name = find_text(data, "Invoice_Line_Replacement_Data", "Item_Description")
        assert name == find_text(data, "Invoice_Number") == expected[row.file_id]
        expected_content = json.loads(bodies[row.file_id])["attachments"][0]["filedata"]
        is_intact = (
            find_text(data, "Attachment_Data", "File_Content") == expected_content
        )
        assert is_intact


def test_validation_and_targets_are_independent_of_document_size(spark, tables):
    # The second document is intentionally malformed: it has a number as an object key.
    actions = {
        f'"{"n" * 60_000}":1': "add",
        '"a":1e2, 1e5:2': None,
        '"addOnly":false,"ref":1e3': "no_target",
        '"addOnly":false,"ref":"1e3","a":1e3': "update",
    }
    files_df = tables(
        landed_files=make_landed_files(*make_documents_with_attachments(*actions))
    ).files("invoice")
    expected = [
        action or "quarantined" for action in actions.values() for _ in range(3)
    ]
    actual = by_key(
        build_ledger_entries(extract_file_metadata(tax.validate_documents(files_df))),
        "file_id",
        "action",
    )
    assert actual == dict(enumerate(expected))


def test_validation_matches_stdlib_json_parser(spark):
    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    # Mutate a valid document by deleting, inserting or replacing one token.
    long_string = f'"{"é" * 300}\\n"'
    tokens = f'{{ "a" : [ 1e2 , -0.5E+3 , {long_string} ] , {long_string} : {{ "b" : {"1" * 1001} }} }}'.split()
    mutations = [
        *tokens,
        "",
        '"',
        "01e2",
        "1e",
        "NaN",
        "'a'",
        "\f",
        long_string[:-2] + 'x"',
        '"\\u12345"',
    ]
    texts = set(mutations) | {
        " ".join([*tokens[:position], mutation, *tokens[position + drop_count :]])
        for position in range(len(tokens) + 1)
        for mutation in mutations
        for drop_count in (0, 1)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    validated_df = V.parse_documents(df, "text").withColumns(
        {"as_document": isnotnull("document"), "as_record": J.is_valid("text")}
    )
    assert by_key(validated_df, "text", "as_document", "as_record") == {
        text: (is_valid_json(text),) * 2 for text in texts
    }
