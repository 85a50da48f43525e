from __future__ import annotations

import json
from functools import reduce

from duebook.operators import tax
from duebook.sources.tables import Tables
from tests.support import to_multiset, read_feed_rows

MISSING = object()


def nest_value(path, value):
    return reduce(lambda acc, key: {key: acc}, reversed(path), value)


def make_document(country=MISSING, subtotal=MISSING, **overrides):
    scan = {}
    if country is not MISSING:
        scan.update(nest_value([*tax.COUNTRY_PATH[2:], "IdentificationCode"], country))
    if subtotal is not MISSING:
        scan["TaxTotal"] = {"TaxSubtotal": subtotal}
    totals = {"voucher_id_new_subtotal": "100", "voucher_id_new_tax": "10"}
    return json.dumps({**totals, **nest_value(tax.SCAN_PATH, scan), **overrides})


def run_tax_enrichment(frame, *bodies, **options):
    files_df = frame(
        "landed_files", *({"file_id": i, "body": body} for i, body in enumerate(bodies))
    )
    return tax.enrich_with_tax(tax.validate_documents(files_df), **options).orderBy(
        "file_id"
    )


def percent(value):
    return {"TaxCategory": {"Percent": value}}


def test_header_falls_back_to_totals_only_when_scan_is_malformed(frame):
    cases = {
        make_document(subtotal=percent("10.0")): ("AU", "10", "AUS_GST_10"),
        make_document("NZ", [percent(14.5), percent(0)]): ("NZ", "15", "NZL_GST_15"),
        make_document("AU"): ("AU", "0", "AUS_GST_0"),
        make_document("AU", {"TaxCategory": {}}): ("AU", "0", "AUS_GST_0"),
        make_document("AU", percent(None)): ("AU", "0", "AUS_GST_0"),
        make_document("AU", []): ("AU", "10", "AUS_GST_10"),
        make_document("AU", None): ("AU", "10", "AUS_GST_10"),
        make_document("AU", [None]): ("AU", "10", "AUS_GST_10"),
        make_document("AU", {"TaxCategory": "S"}): ("AU", "10", "AUS_GST_10"),
        make_document("NZ", [], voucher_id_new_tax=14.5): ("NZ", "15", "NZL_GST_15"),
        make_document("AU", [], voucher_id_new_subtotal=0): ("AU", "0", "AUS_GST_0"),
        make_document("AU", [], voucher_id_new_subtotal="n/a"): (
            "AU",
            "0",
            "AUS_GST_0",
        ),
        make_document("NZ", percent(10)): ("NZ", "10", "UNKNOWN"),
        make_document("au", percent(10)): ("au", "10", "UNKNOWN"),
        make_document(None, percent(10)): (None, "10", "UNKNOWN"),
    }
    assert run_tax_enrichment(frame, *cases).select(
        *tax.HEADER_FIELDS
    ).collect() == list(cases.values())


def test_line_percentages_round_to_integers_or_default_to_zero(frame):
    cases = [
        (9.5, "10"),
        (10.5, "11"),
        (-0.5, "-1"),
        (-0.4, "0"),
        (" 10.40 ", "10"),
        ("1e1", "10"),
    ]
    cases += [(value, "0") for value in (None, "", "10%", "NaN", True, [10], {"a": 1})]
    body = make_document(line_items=[{"tax_percent": value} for value, _ in cases])
    lines = (
        tax.tax_enrich_lines(run_tax_enrichment(frame, body))
        .orderBy("line_no")
        .collect()
    )
    assert [line.line_tax_percent for line in lines] == [
        expected for _, expected in cases
    ]


def test_tax_codes_can_be_overridden(frame):
    enriched_df = run_tax_enrichment(
        frame, make_document("SG", percent(9)), tax_codes={("SG", 9): "SG_GST"}
    )
    assert enriched_df.first().header_tax_code == "SG_GST"


def test_quarantine_records_first_failed_check_and_original_text(frame):
    # The malformed documents are synthetic.
    cases = {
        None: "invalid_json",
        "": "invalid_json",
        " ": "invalid_json",
        '{"ref": "A"': "invalid_json",
        '{"ref": "A"} and more': "invalid_json",
        '{"ref": "A"}, {"ref": "B"}': "invalid_json",
        '{"ref": "A"}]': "invalid_json",
        '{"ref": "A"}}': "invalid_json",
        '{"ref": "A"}, "date": null': "invalid_json",
        "{'ref': 'A'}": "invalid_json",
        "null": "not_an_object",
        '"{}"': "not_an_object",
        "[{}]": "not_an_object",
        json.dumps(nest_value(tax.SCAN_PATH[:1], None)): "bad_country_path",
        json.dumps(
            {**nest_value(tax.COUNTRY_PATH, "AU"), "line_items": 1}
        ): "bad_country_path",
        '{"line_items": null}': "bad_line_items",
        '{"line_items": {}}': "bad_line_items",
        '{"line_items": [{}, null]}': "bad_line_items",
    }
    valid_bodies = ["{}", ' {"line_items": []}\n', '{"ref": 1, "ref": 2}']
    quarantine_df = tax.invoice_quarantine(
        run_tax_enrichment(frame, *cases, *valid_bodies)
    )
    assert to_multiset(quarantine_df, "original_data", "exception") == to_multiset(
        cases.items()
    )


def test_enrichment_overwrites_tax_fields_and_preserves_others(frame):
    line = {"tax_percent": 10, "line_tax_code": "stale", "batch": {"lot": [1, None]}}
    bodies = [
        json.dumps({"header_tax_code": "stale", "note": None, "line_items": [line]}),
        "{}",
        "[",
    ]
    header = {
        "header_country_code": "AU",
        "header_tax_percent": "0",
        "header_tax_code": "AUS_GST_0",
    }
    taxed_line = {**line, "line_tax_percent": "10", "line_tax_code": "AUS_GST_10"}
    enriched_bodies = [
        row[0]
        for row in run_tax_enrichment(frame, *bodies)
        .select(tax.build_enriched_json())
        .collect()
    ]
    assert list(map(json.loads, enriched_bodies)) == [
        {**header, "note": None, "line_items": [taxed_line]},
        header,
        {
            "error": tax.FAILURE_MESSAGE,
            "exception": "invalid_json",
            "original_data": "[",
        },
    ]


def test_enriched_documents_preserve_source_data(spark, sample_dir):
    def drop_tax_fields(obj):
        return {
            k: v
            for k, v in obj.items()
            if k not in (*tax.HEADER_FIELDS, *tax.LINE_FIELDS)
        }

    originals = {
        row["file_id"]: row["body"] for row in read_feed_rows(sample_dir, "invoice")
    }
    enriched_df = tax.enrich_with_tax(
        tax.filter_valid_documents(
            tax.validate_documents(Tables(spark, sample_dir).files("invoice"))
        )
    )
    serialized_df = enriched_df.select(
        "file_id", tax.build_enriched_json(), *tax.HEADER_FIELDS
    )
    for file_id, text, *header in serialized_df.collect():
        before, after = (
            json.loads(t, object_hook=drop_tax_fields)
            for t in (originals[file_id], text)
        )
        assert after == before
        assert [json.loads(text)[name] for name in tax.HEADER_FIELDS] == header


def test_summary_deduplicates_files_but_not_identical_lines(frame):
    lines = [{"price_subtotal": 5, "tax_percent": 10}] * 2
    invoice = make_document(line_items=lines)
    refund = make_document(line_items=lines[:1], move_type="in_refund")
    summary_df = tax.tax_code_summary(
        run_tax_enrichment(frame, invoice, invoice, refund)
    )
    assert to_multiset(summary_df) == to_multiset(
        [("unknown", "unknown", "AUS_GST_10", 2, 3, 5, 3)]
    )
