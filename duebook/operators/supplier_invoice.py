"""Reshape enriched invoice documents into supplier invoice requests for the payment system.

Element names and each ID's `type` are defined by that system's request schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    ltrim,
    schema_of_variant,
    size,
    transform,
    when,
)

from duebook.functions import variants as V
from duebook.functions.numbers import without_exponent
from duebook.functions.text import null_if_empty, or_default
from duebook.functions.xml import (
    build_element,
    replace_illegal_chars,
    add_namespace_prefix,
    render,
)
from duebook.operators.tax import (
    MONEY_TYPE,
    UNKNOWN_CODE,
    filter_valid_documents,
    is_refund,
    get_header_text,
)

INVOICE_REQUEST = "Submit_Supplier_Invoice_Request"
ADJUSTMENT_REQUEST = "Submit_Supplier_Invoice_Adjustment_Request"

# The element that holds the invoice data, by request type.
DATA_ELEMENTS = {
    INVOICE_REQUEST: "Supplier_Invoice_Data",
    ADJUSTMENT_REQUEST: "Supplier_Invoice_Adjustment_Data",
}

# The element that references the update target, and its ID type, by request type.
REFERENCE_ELEMENTS = {
    INVOICE_REQUEST: ("Supplier_Invoice_Reference", "Supplier_Invoice_Reference_ID"),
    ADJUSTMENT_REQUEST: (
        "Supplier_Invoice_Adjustment_Reference",
        "Supplier_Invoice_Adjustment_Reference_ID",
    ),
}

SOAP_NAMESPACE = "http://schemas.xmlsoap.org/soap/envelope/"


@dataclass(frozen=True)
class RequestSettings:
    """Settings shared by all requests: service metadata and account coding.

    `spend_category` and `worktags` are organisation-specific. Each worktag is an (ID type, code)
    pair.
    """

    namespace: str = "urn:duebook:supplier-invoice"
    version: str = "v44.0"
    comment: str = "Submitted by the invoice export"
    memo: str = "Imported invoice line"
    tax_applicability: str = "Purchase_GST"
    tax_recoverability: str = "Fully_Recoverable"
    tax_option: str = "CALC_TAX_DUE"
    spend_category: str | None = None
    unit_of_measure: str = "EA"
    worktags: tuple[tuple[str, str], ...] = ()


DEFAULT_SETTINGS = RequestSettings()


def _header_text(name: str) -> Column:
    return replace_illegal_chars(get_header_text(name))


def _format_amount(value: Column) -> Column:
    """Format an amount without scientific notation, which XML decimals do not allow."""
    is_plain_decimal = ltrim(value, lit("-.0123456789")) == ""
    return when(is_plain_decimal, value).otherwise(
        replace_illegal_chars(without_exponent(value))
    )


def _build_reference(id_type: str, value: Column | str | None) -> Column:
    """Build a reference to an object in the payment system, or null if `value` is null."""
    if value is None:
        value = lit(None).cast("string")
    reference = build_element(ID=build_element(_type=id_type, _VALUE=value))
    return reference if isinstance(value, str) else when(value.isNotNull(), reference)


def _request_name() -> Column:
    return when(is_refund(), ADJUSTMENT_REQUEST).otherwise(INVOICE_REQUEST)


def is_new_document() -> Column:
    """Return whether the parsed `document` is new. It is an update only if `addOnly` is false."""
    return or_default(V.get_boolean(V.get_member("document", V.path("addOnly"))), True)


def update_target_id() -> Column:
    """Return the ID of the invoice or adjustment that the parsed `document` updates, if any."""

    def get_string_field(name: str) -> Column:
        is_string = (
            schema_of_variant(V.get_member("document", V.path(name))) == "STRING"
        )
        return when(is_string, null_if_empty(get_header_text(name)))

    reference = when(
        is_refund(), get_string_field("supplierInvoiceAdjustmentReference")
    ).otherwise(get_string_field("supplierInvoiceReference"))
    return when(~is_new_document(), coalesce(reference, get_string_field("ref")))


def reference_name() -> Column:
    """Return the name of the element used to reference the parsed `document`'s update target."""
    invoice_element, adjustment_element = (
        name for name, _ in REFERENCE_ELEMENTS.values()
    )
    return when(is_refund(), adjustment_element).otherwise(invoice_element)


def _is_taxed() -> Column:
    return get_header_text("amount_tax").isNotNull()


def _is_line_taxed(line: Column) -> Column:
    return line["tax_percent"].isNotNull()


def _attachments_with_content() -> Column:
    return F.filter("attachments", lambda attachment: attachment["filedata"] != "")


def _build_attachment(attachment: Column) -> Column:
    return build_element(
        _Filename=replace_illegal_chars(attachment["filename"]),
        _Encoding="UTF-8",
        _Content_Type=replace_illegal_chars(attachment["mimeCode"]),
        _Compressed=0,
        File_Content=replace_illegal_chars(attachment["filedata"]),
    )


def _build_header_tax(settings: RequestSettings) -> Column:
    tax_code = col("header_tax_code")
    return build_element(
        Tax_Applicability_Reference=_build_reference(
            "Tax_Applicability_ID", settings.tax_applicability
        ),
        Tax_Code_Reference=_build_reference("Tax_Code_ID", tax_code),
        Tax_Rate_Data=build_element(
            Tax_Rate_Reference=_build_reference("Tax_Rate_ID", tax_code),
            Tax_Amount=_format_amount(get_header_text("amount_tax")),
            Tax_Recoverability_Reference=_build_reference(
                "Tax_Recoverability_Object_ID", settings.tax_recoverability
            ),
        ),
    )


def _build_line(line: Column, settings: RequestSettings) -> Column:
    is_taxed = _is_line_taxed(line)
    worktags = [_build_reference(*worktag) for worktag in settings.worktags]
    tax_options = build_element(
        Tax_Recoverability_1_Reference=_build_reference(
            "Tax_Recoverability_Object_ID", settings.tax_recoverability
        ),
        Tax_Option_1_Reference=_build_reference("Tax_Option_ID", settings.tax_option),
    )
    return build_element(
        Line_Order=1,
        Item_Description=replace_illegal_chars(line["name"]),
        Spend_Category_Reference=_build_reference(
            "Spend_Category_ID", settings.spend_category
        ),
        Quantity=_format_amount(line["quantity"]),
        Unit_of_Measure_Reference=_build_reference(
            "UN_CEFACT_Common_Code_ID", settings.unit_of_measure
        ),
        Unit_Cost=_format_amount(line["voucher_line_id_unit_price"]),
        Extended_Amount=_format_amount(line["price_subtotal"]),
        Memo=settings.memo,
        Worktags_Reference=array(*worktags) if worktags else _build_reference("", None),
        Tax_Applicability_Reference=when(
            is_taxed,
            _build_reference("Tax_Applicability_ID", settings.tax_applicability),
        ),
        Tax_Code_Reference=when(
            is_taxed, _build_reference("Tax_Code_ID", line["line_tax_code"])
        ),
        Tax_Rate_Options_Data=when(is_taxed, tax_options),
    )


def reshape_invoices(
    enriched: DataFrame,
    settings: RequestSettings = DEFAULT_SETTINGS,
    passthrough_cols: Sequence[Column | str] = ("file_id",),
) -> DataFrame:
    """Reshape the valid documents from `enrich_with_tax` into nested request columns.

    `passthrough_cols` come first in the output. Empty attachments are dropped, and tax elements are
    omitted for headers and lines that specify no tax. `target_id` comes from `update_target_id`.
    """
    invoice_number = _header_text("ref")
    invoice_data = build_element(
        Submit=1,
        Suppliers_Invoice_Number=invoice_number,
        Supplier_Invoice_ID=invoice_number,
        Locked_in_Workday=0,
        Invoice_Number=invoice_number,
        Company_Reference=_build_reference(
            "Company_Reference_ID", _header_text("source_component_short_name")
        ),
        Supplier_Reference=_build_reference(
            "Supplier_ID", _header_text("partner_id_external_source_id")
        ),
        Invoice_Date=_header_text("invoice_date"),
        Invoice_Received_Date=_header_text("date"),
        Payment_Terms_Reference=_build_reference(
            "Payment_Terms_ID", _header_text("invoice_payment_term_id_name")
        ),
        Attachment_Data=transform(_attachments_with_content(), _build_attachment),
        Tax_Code_Data=when(_is_taxed(), _build_header_tax(settings)),
        Invoice_Line_Replacement_Data=transform(
            "lines", lambda line: _build_line(line, settings)
        ),
    )
    process_parameters = build_element(
        Auto_Complete=1, Comment_Data=build_element(Comment=settings.comment)
    )
    reshaped = filter_valid_documents(enriched).select(
        *passthrough_cols,
        update_target_id().alias("target_id"),
        _request_name().alias("request_name"),
        is_new_document().alias("add_only"),
        lit(settings.version).alias("version"),
        process_parameters.alias("process_parameters"),
        invoice_data.alias("invoice_data"),
    )
    # Literal fields inside optional structs must be nullable, or Arrow rejects the result.
    nullable_type = reshaped.schema["invoice_data"].dataType.toNullable()
    return reshaped.withColumn("invoice_data", col("invoice_data").cast(nullable_type))


def invoice_request_xml(
    reshaped: DataFrame, settings: RequestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace the nested columns from `reshape_invoices` with `request_xml`, a SOAP envelope.

    For an update with a `target_id`, the request begins with a reference to that target.
    """
    target_id = col("target_id")

    def with_namespace(name: str) -> Column:
        return col(name).cast(
            add_namespace_prefix(reshaped.schema[name].dataType, "si")
        )

    def build_request(name: str) -> Column:
        element_name, id_type = REFERENCE_ELEMENTS[name]
        reference = build_element(
            **{
                "si:ID": build_element(
                    **{"_si:type": id_type}, _VALUE=replace_illegal_chars(target_id)
                )
            }
        )
        content = {
            "_xmlns:si": settings.namespace,
            "_si:Add_Only": col("add_only"),
            "_si:version": col("version"),
            f"si:{element_name}": when(target_id.isNotNull(), reference),
            "si:Business_Process_Parameters": with_namespace("process_parameters"),
            f"si:{DATA_ELEMENTS[name]}": with_namespace("invoice_data"),
        }
        return when(col("request_name") == name, build_element(**content))

    body = build_element(
        **{f"si:{name}": build_request(name) for name in DATA_ELEMENTS}
    )
    envelope = build_element(**{"_xmlns:env": SOAP_NAMESPACE, "env:Body": body})
    rendered = reshaped.withColumn("request_xml", render("env:Envelope", envelope))
    return rendered.drop("process_parameters", "invoice_data")


def build_export_manifest(enriched: DataFrame) -> DataFrame:
    """Return each document's status ('exported' or 'quarantined') and a summary of its request."""
    is_valid = col("failure").isNull()
    taxed_lines = F.filter("lines", _is_line_taxed)

    def add_subtotal(acc: Column, line: Column) -> Column:
        subtotal = or_default(line["price_subtotal"].try_cast(MONEY_TYPE), 0)
        return (acc + subtotal).cast("decimal(28,2)")

    total = aggregate("lines", lit(0).cast("decimal(28,2)"), add_subtotal)
    summary_cols = {
        "request_name": _request_name(),
        "invoice_number": get_header_text("ref"),
        "supplier_id": get_header_text("partner_id_external_source_id"),
        "tax_code": when(_is_taxed(), col("header_tax_code")),
        "line_count": size("lines"),
        "taxed_line_count": size(taxed_lines),
        "unknown_line_count": size(
            F.filter(taxed_lines, lambda line: line["line_tax_code"] == UNKNOWN_CODE)
        ),
        "attachment_count": size(_attachments_with_content()),
        "extended_total": total.try_cast(MONEY_TYPE),
    }
    return enriched.select(
        "file_id",
        when(is_valid, "exported").otherwise("quarantined").alias("status"),
        *(when(is_valid, value).alias(name) for name, value in summary_cols.items()),
    )
