from __future__ import annotations

import json
from xml.etree import ElementTree

from duebook.jobs.invoices import export_supplier_invoices
from duebook.operators.supplier_invoice import (
    DEFAULT_SETTINGS,
    SOAP_NAMESPACE,
    RequestSettings,
    reshape_invoices,
)
from duebook.operators.tax import enrich_with_tax, validate_documents
from duebook.queries import invoices as reports
from tests.support import by_key, read_feed_rows, read_files, write_files

NAMESPACE_PREFIX = f"{{{DEFAULT_SETTINGS.namespace}}}"


def parse_request(request_xml):
    envelope = ElementTree.fromstring(request_xml)
    assert envelope.tag == f"{{{SOAP_NAMESPACE}}}Envelope"
    (request,) = envelope.find(f"{{{SOAP_NAMESPACE}}}Body")
    return request


def find_text(element, *path):
    return element.findtext("/".join(NAMESPACE_PREFIX + tag for tag in path))


def find_number(element, *path):
    text = find_text(element, *path)
    return text and float(text)


def test_request_xml_matches_source_documents(spark, sample_dir):
    bodies = {
        row["file_id"]: row["body"] for row in read_feed_rows(sample_dir, "invoice")
    }
    header_codes = by_key(
        reports.tax_enrich_header(spark, sample_dir), "file_id", "header_tax_code"
    )
    line_codes = {
        r[:2]: r.line_tax_code
        for r in reports.tax_enrich_lines(spark, sample_dir).collect()
    }
    rows = reports.invoice_request_xml(spark, sample_dir).collect()
    assert sorted(row.file_id for row in rows) == sorted(
        filter(header_codes.get, bodies)
    )

    for row in rows:
        source, request = json.loads(bodies[row.file_id]), parse_request(
            row.request_xml
        )
        suffix = "_Adjustment" if source.get("move_type") == "in_refund" else ""
        assert row.request_name == f"Submit_Supplier_Invoice{suffix}_Request"
        assert request.tag == NAMESPACE_PREFIX + row.request_name
        assert row.add_only is (source.get("addOnly") is not False)
        assert request.attrib == {
            f"{NAMESPACE_PREFIX}Add_Only": json.dumps(row.add_only),
            f"{NAMESPACE_PREFIX}version": "v44.0",
        }
        assert find_text(request, "Business_Process_Parameters", "Auto_Complete") == "1"
        target_id = source.get(f"supplierInvoice{suffix[1:]}Reference") or source.get(
            "ref"
        )
        reference_ids = [find_text(child, "ID") for child in request[:-2]]
        assert reference_ids == ([target_id] if target_id and not row.add_only else [])

        data = request.find(f"{NAMESPACE_PREFIX}Supplier_Invoice{suffix}_Data")
        assert find_text(data, "Invoice_Number") == source.get("ref")
        supplier_id = find_text(data, "Supplier_Reference", "ID")
        assert supplier_id == source.get("partner_id_external_source_id")
        has_tax_amount = source.get("amount_tax") is not None
        tax_code = find_text(data, "Tax_Code_Data", "Tax_Code_Reference", "ID")
        assert tax_code == (header_codes[row.file_id] if has_tax_amount else None)
        source_attachments = source.get("attachments", [])
        assert [
            (
                attachment.get(f"{NAMESPACE_PREFIX}Filename"),
                find_text(attachment, "File_Content"),
            )
            for attachment in data.iterfind(f"{NAMESPACE_PREFIX}Attachment_Data")
        ] == [
            (a["filename"], a["filedata"]) for a in source_attachments if a["filedata"]
        ]

        lines = data.findall(f"{NAMESPACE_PREFIX}Invoice_Line_Replacement_Data")
        items = source.get("line_items", [])
        for line_no, (line, item) in enumerate(zip(lines, items, strict=True), 1):
            assert find_text(line, "Item_Description") == item.get("name")
            assert find_number(line, "Quantity") == item.get("quantity")
            assert find_number(line, "Extended_Amount") == item.get("price_subtotal")
            tax_code = (
                None
                if item.get("tax_percent") is None
                else line_codes[row.file_id, line_no]
            )
            assert find_text(line, "Tax_Code_Reference", "ID") == tax_code


def test_reshaped_invoices_convert_to_arrow(spark, sample_dir):
    reshaped_df = reports.invoice_reshape(spark, sample_dir)
    assert reshaped_df.toArrow().num_rows == reshaped_df.count()


def test_reshape_populates_constants_and_omits_missing_fields(frame):
    body = {
        "ref": 7,
        "addOnly": "false",
        "line_items": [{"tax_percent": ""}, {"quantity": 2.5}],
    }
    files_df = frame("landed_files", {"body": json.dumps(body)})
    row = reshape_invoices(
        enrich_with_tax(validate_documents(files_df)), reports.REQUEST_SETTINGS
    ).first()
    data = row.invoice_data
    assert row.add_only
    assert (
        data.Suppliers_Invoice_Number
        == data.Supplier_Invoice_ID
        == data.Invoice_Number
        == "7"
    )
    assert (data.Supplier_Reference, data.Tax_Code_Data, data.Attachment_Data) == (
        None,
        None,
        [],
    )
    taxed_line, untaxed_line = data.Invoice_Line_Replacement_Data
    assert taxed_line.Tax_Code_Reference.ID == ("Tax_Code_ID", "AUS_GST_0")
    assert (
        untaxed_line.Line_Order,
        untaxed_line.Quantity,
        untaxed_line.Tax_Rate_Options_Data,
    ) == (1, "2.5", None)
    assert (
        tuple(tag.ID for tag in untaxed_line.Worktags_Reference)
        == reports.REQUEST_SETTINGS.worktags
    )


def test_export_writes_one_request_per_valid_document_on_rerun(spark, tmp_path, out):
    special_chars = "a & b <c> \"d\" 'e' ]]> é 印刷 😀\r\n\t"
    valid_document = {
        "ref": special_chars,
        "amount_tax": 0,
        "attachments": [
            {"filedata": ""},
            "stray",
            {"filename": special_chars, "filedata": "QQ=="},
        ],
        "line_items": [
            {"name": "bell \a", "price_subtotal": 12345678.9, "tax_percent": 7},
            {"name": "", "price_subtotal": "0.10"},
            {"tax_percent": None},
        ],
    }
    # The malformed files are synthetic.
    files = {
        "2025/fit.json": json.dumps(valid_document),
        "bare.json": "{}",
        "empty.json": "",
        "raw.json": b"\xff",
    }
    input_dir = write_files(tmp_path / "in", files)
    export_supplier_invoices(spark, input_dir, out)
    version = export_supplier_invoices(
        spark, input_dir, out, RequestSettings(memo="Second run")
    )

    requests = read_files(version.path("requests"))
    assert requests.keys() == {"2025/fit.json.xml", "bare.json.xml"}
    minimal_data = parse_request(requests["bare.json.xml"])[1]
    assert [child.text for child in minimal_data] == ["1", "0"]
    data = parse_request(requests["2025/fit.json.xml"])[1]
    assert find_text(data, "Invoice_Number") == special_chars
    assert (
        data.find(f"{NAMESPACE_PREFIX}Attachment_Data").get(
            f"{NAMESPACE_PREFIX}Filename"
        )
        == special_chars
    )
    lines = data.findall(f"{NAMESPACE_PREFIX}Invoice_Line_Replacement_Data")
    descriptions = [find_text(line, "Item_Description") for line in lines]
    assert descriptions == ["bell \N{REPLACEMENT CHARACTER}", "", None]
    assert find_text(lines[0], "Memo") == "Second run"

    manifest_df = version.read("manifest").join(version.read("files"), "file_id")
    count_columns = [
        "line_count",
        "taxed_line_count",
        "unknown_line_count",
        "attachment_count",
    ]
    assert by_key(
        manifest_df, "path", "status", "tax_code", *count_columns, "extended_total"
    ) == {
        "2025/fit.json": ("exported", "AUS_GST_0", 3, 1, 1, 1, 12345679),
        "bare.json": ("exported", None, 0, 0, 0, 0, 0),
        "empty.json": ("quarantined", *[None] * 6),
        "raw.json": ("quarantined", *[None] * 6),
    }
    assert {row.original_data for row in version.read("quarantine").collect()} == {
        "",
        None,
    }
