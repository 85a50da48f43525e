"""Validate invoice documents and enrich them with tax percentages and tax codes.

All transformations except the summary are row-wise, so they support both batch and streaming
input and never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    forall,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from duebook.functions import json_text as J
from duebook.functions import variants as V
from duebook.functions.binding import let
from duebook.functions.numbers import whole_number
from duebook.functions.text import or_default, or_unknown
from duebook.plans.lineage import evaluate_once

TaxCodes = Mapping[tuple[str, int], str]

# The payment system's tax codes, keyed by customer country and integer percentage.
TAX_CODES: TaxCodes = {
    ("AU", 10): "AUS_GST_10",
    ("AU", 0): "AUS_GST_0",
    ("NZ", 15): "NZL_GST_15",
    ("NZ", 0): "NZL_GST_0",
}
UNKNOWN_CODE = "UNKNOWN"
DEFAULT_COUNTRY = "AU"

# JSON paths to the scanned invoice, the customer's country and the tax subtotal.
SCAN_PATH = ("voucher_id_ocr_data_scan_response", "Invoice")
COUNTRY_PATH = (
    *SCAN_PATH,
    "AccountingCustomerParty",
    "Party",
    "PostalAddress",
    "Country",
)
_SINGLE_SUBTOTAL_PATH = (*SCAN_PATH, "TaxTotal", "TaxSubtotal")
_FIRST_SUBTOTAL_PATH = (*SCAN_PATH, "TaxTotal", "TaxSubtotal[0]")

# JSON fields extracted from a document, its attachments and its lines.
HEADER_MEMBERS = (
    "ref",
    "move_type",
    "source_component_short_name",
    "partner_id_external_source_id",
    "invoice_date",
    "date",
    "invoice_payment_term_id_name",
    "amount_tax",
    "voucher_id_new_tax",
    "voucher_id_new_subtotal",
    "supplierInvoiceReference",
    "supplierInvoiceAdjustmentReference",
)
ATTACHMENT_MEMBERS = ("filename", "mimeCode", "filedata")
LINE_MEMBERS = (
    "name",
    "quantity",
    "voucher_line_id_unit_price",
    "price_subtotal",
    "tax_percent",
)

# Fields that enrichment adds to a document and to each of its lines.
HEADER_FIELDS = ("header_country_code", "header_tax_percent", "header_tax_code")
LINE_FIELDS = ("line_tax_percent", "line_tax_code")

FAILURE_MESSAGE = "Failed to process input JSON"
REFUND_MOVE_TYPE = "in_refund"
MONEY_TYPE = "decimal(18,2)"

# Tax as a percentage of the subtotal, as a string, or null unless the subtotal is positive.
# Uses decimal arithmetic when both amounts fit the decimal type, and floating point otherwise.
_PERCENTAGE_SQL = """
pair -> CASE
    WHEN NOT coalesce(try_cast(pair[1] AS double) > 0, false) THEN NULL
    WHEN forall(pair, amount -> try_cast(amount AS decimal(22, 6)) = try_cast(amount AS double))
        THEN string(cast(pair[0] AS decimal(22, 6)) * 100 / cast(pair[1] AS decimal(22, 6)))
    ELSE string(try_cast(pair[0] AS double) * 100 / try_cast(pair[1] AS double))
END
"""


def get_header_text(name: str) -> Column:
    """Return one of a validated document's `HEADER_MEMBERS` as a string."""
    return col(f"header.{name}")


def _is_malformed(base_path: Sequence[str], *segments: str) -> Column:
    """Return whether any of the path `segments` below `base_path` resolves to a non-object."""
    paths = (
        V.path(*base_path, *segments[: depth + 1]) for depth in range(len(segments))
    )
    return V.has_non_object("document", *paths)


def _has_lines() -> Column:
    return V.get_member("document", V.path("line_items")).isNotNull()


def _failure_reason() -> Column:
    """Return the code of the first failed check. A missing field passes, but a JSON null fails."""
    lacks_country = ~V.is_object("document", V.path(*COUNTRY_PATH))
    all_lines_are_objects = forall(
        V.get_object_array("document", V.path("line_items"), ()), isnotnull
    )
    return (
        when(col("document").isNull(), "invalid_json")
        .when(~V.is_object("document", V.path()), "not_an_object")
        .when(lacks_country & _is_malformed((), *COUNTRY_PATH), "bad_country_path")
        .when(
            ~or_default(all_lines_are_objects, False) & _has_lines(), "bad_line_items"
        )
    )


def _to_integer_percent(percent: Column) -> Column:
    """Round a number or numeric string to an integer string, returning '0' for anything else."""
    return or_default(whole_number(percent), "0")


def _country() -> Column:
    country_code = V.get_member("document", V.path(*COUNTRY_PATH, "IdentificationCode"))
    return when(country_code.isNull(), DEFAULT_COUNTRY).otherwise(V.text(country_code))


def _scanned_percent() -> Column:
    paths = (
        V.path(*base_path, "TaxCategory", "Percent")
        for base_path in (_SINGLE_SUBTOTAL_PATH, _FIRST_SUBTOTAL_PATH)
    )
    return coalesce(*(V.text("document", path) for path in paths))


def _header_percent() -> Column:
    """Return the scanned tax percentage, or tax / subtotal only if the scan is malformed."""
    is_scan_malformed = when(
        V.is_object("document", V.path(*_FIRST_SUBTOTAL_PATH)),
        _is_malformed(_FIRST_SUBTOTAL_PATH, "TaxCategory"),
    ).otherwise(_is_malformed(SCAN_PATH, "TaxTotal", "TaxSubtotal", "TaxCategory"))
    amounts = array(
        get_header_text("voucher_id_new_tax"),
        get_header_text("voucher_id_new_subtotal"),
    )
    derived_percent = let(amounts, _PERCENTAGE_SQL)
    return _to_integer_percent(
        when(is_scan_malformed, derived_percent).otherwise(col("scanned_percent"))
    )


def _lookup_tax_code(percent: Column, tax_codes: TaxCodes) -> Column:
    tax_code_map = map_from_arrays(
        lit([f"{rate}/{country}" for country, rate in tax_codes]),
        lit(list(tax_codes.values())),
    )
    lookup_key = concat(percent, lit("/"), "header_country_code")
    return or_default(try_element_at(tax_code_map, lookup_key), UNKNOWN_CODE)


def is_refund() -> Column:
    """Return whether the parsed `document` is a supplier credit note."""
    return get_header_text("move_type").eqNullSafe(REFUND_MOVE_TYPE)


def validate_documents(files: DataFrame) -> DataFrame:
    """Parse each `body` into `document` and set `failure` to a reason code if it is invalid.

    Also extracts the values used downstream as strings; Spark prunes any that go unused. Neither
    the validation result nor the extracted values depend on document size.
    """

    def extract_objects(name: str, fields: Sequence[str]) -> Column:
        return coalesce(V.get_object_array("document", V.path(name), fields), array())

    return V.with_values(
        evaluate_once(V.parse_documents(files, "body"), failure=_failure_reason()),
        header=V.get_fields("document", V.path(), HEADER_MEMBERS),
        country=_country(),
        scanned_percent=_scanned_percent(),
        line_items=extract_objects("line_items", LINE_MEMBERS),
        attachments=extract_objects("attachments", ATTACHMENT_MEMBERS),
    )


def enrich_with_tax(validated: DataFrame, tax_codes: TaxCodes = TAX_CODES) -> DataFrame:
    """Add the header's country, tax percentage and tax code, and the tax-enriched `lines`.

    Each element of `lines` contains the `LINE_MEMBERS` and `LINE_FIELDS`, all as strings.
    Percentages are integer strings, rounded half away from zero, or '0' if unparseable. The
    new columns are null for invalid documents.
    """
    is_valid = col("failure").isNull()

    def with_tax_percent(line: Column) -> Column:
        return line.withField(
            "line_tax_percent", _to_integer_percent(line["tax_percent"])
        )

    def with_tax_code(line: Column) -> Column:
        return line.withField(
            "line_tax_code", _lookup_tax_code(line["line_tax_percent"], tax_codes)
        )

    with_header = validated.withColumns(
        {
            "header_country_code": when(is_valid, col("country")),
            "header_tax_percent": when(is_valid, _header_percent()),
        }
    )
    return with_header.withColumns(
        {
            "header_tax_code": when(
                is_valid, _lookup_tax_code(col("header_tax_percent"), tax_codes)
            ),
            "lines": when(
                is_valid,
                transform(transform("line_items", with_tax_percent), with_tax_code),
            ),
        }
    )


def filter_valid_documents(validated: DataFrame) -> DataFrame:
    """Return the documents that passed `validate_documents`."""
    return validated.filter(col("failure").isNull())


def _error_record() -> list[Column]:
    return [
        lit(FAILURE_MESSAGE).alias("error"),
        col("failure").alias("exception"),
        col("body").alias("original_data"),
    ]


def invoice_quarantine(validated: DataFrame) -> DataFrame:
    """Return an error record, with the raw body, for each document that failed validation."""
    return validated.filter(col("failure").isNotNull()).select(
        "file_id", *_error_record()
    )


def select_tax_headers(enriched: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each document's status ('ok' or 'error'), its header fields and any `extra_cols`."""
    status = when(col("failure").isNull(), "ok").otherwise("error")
    return enriched.select(
        "file_id", status.alias("status"), *HEADER_FIELDS, *extra_cols
    )


def build_enriched_json() -> Column:
    """Serialize an `enrich_with_tax` row as JSON: the document with tax fields, or an error record.

    Other fields are preserved verbatim. Tax fields from a previous enrichment are overwritten.
    """

    def add_line_tax_fields(line_json: Column, line: Column) -> Column:
        tax_fields = {name: J.quote(line[name]) for name in LINE_FIELDS}
        return J.to_json_object(J.with_members(J.members(line_json), tax_fields))

    def enrich_line_items(name: Column, value: Column) -> Column:
        lines_json = J.to_json_array(
            zip_with(J.array_elements(value), "lines", add_line_tax_fields)
        )
        return when(name == "line_items", lines_json).otherwise(value)

    header_fields = {name: J.quote(name) for name in HEADER_FIELDS}
    document_json = J.to_json_object(
        J.with_members(
            transform_values(J.members("body"), enrich_line_items), header_fields
        )
    )
    error_json = to_json(struct(*_error_record()), {"ignoreNullFields": "false"})
    return when(col("failure").isNull(), document_json).otherwise(error_json)


def _explode_lines(enriched: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    # Project before exploding, so `passthrough_cols` are evaluated per document and not per line.
    documents = enriched.select(*passthrough_cols, "lines")
    return documents.select("*", posexplode("lines").alias("position", "line"))


def tax_enrich_lines(enriched: DataFrame) -> DataFrame:
    """Return one row per line of each valid document, numbered from 1."""
    return _explode_lines(enriched, "file_id").select(
        "file_id",
        (col("position") + 1).alias("line_no"),
        "line.name",
        col("line.quantity").try_cast(MONEY_TYPE).alias("quantity"),
        col("line.price_subtotal").try_cast(MONEY_TYPE).alias("price_subtotal"),
        "line.line_tax_percent",
        "line.line_tax_code",
    )


def tax_code_summary(enriched: DataFrame) -> DataFrame:
    """Aggregate net amounts by company, month and line tax code.

    Also counts the lines whose tax code differs from their header's. Files with identical content
    are deduplicated by SHA-256 digest, which keeps bodies and attachments out of the shuffle.
    """
    lines = _explode_lines(
        enriched,
        unhex(sha2("body", 256)).alias("digest"),
        or_unknown(get_header_text("source_component_short_name")).alias("company"),
        or_unknown(get_header_text("invoice_date").substr(1, 7)).alias("month"),
        is_refund().alias("refund"),
        "header_tax_code",
    )
    amount = col("line.price_subtotal").try_cast(MONEY_TYPE)
    distinct_lines = lines.select(
        "digest",
        "position",
        "company",
        "month",
        "line.line_tax_code",
        when(col("refund"), -amount).otherwise(amount).alias("amount"),
        (col("line.line_tax_code") != col("header_tax_code")).alias("differs"),
    ).distinct()
    return distinct_lines.groupBy("company", "month", "line_tax_code").agg(
        count_distinct("digest").alias("document_count"),
        count("*").alias("line_count"),
        or_default(F.sum("amount"), 0).alias("net_amount"),
        count_if("differs").alias("differing_lines"),
    )
