"""Flatten business register records, derive each business's current state, and build reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    format_string,
    from_xml,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from duebook.functions.text import (
    extract_abn,
    null_if_empty,
    or_default,
    or_unknown,
    path_segment,
    strip_extension,
)
from duebook.functions.xml import (
    split_malformed_element,
    get_element_text,
    prepare_for_parsing,
)
from duebook.operators.messages import (
    ACCEPTED,
    filter_by_state,
    rename_invoice_keys,
    rename_message_keys,
)
from duebook.operators.participants import get_listed_abns
from duebook.operators.selection import event_time
from duebook.plans.joins import join_aggregated
from duebook.plans.keyed import get_latest_per_key
from duebook.sources.csv_files import format_csv_line, is_valid_file_name
from duebook.sources.register_xml import RECORD_TAG

ACTIVE = "ACT"
CANCELLED = "CAN"

# All values are strings to preserve leading zeros. All elements are arrays because a scalar would
# keep the last occurrence of a repeated element and we need the first. Attributes start with '_'.
RECORD_SCHEMA = """
    _recordLastUpdatedDate string,
    ABN array<struct<_VALUE: string, _status: string, _ABNStatusFromDate: string>>,
    EntityType array<struct<EntityTypeInd: array<string>, EntityTypeText: array<string>>>,
    MainEntity array<struct<
        NonIndividualName: array<struct<_type: string, NonIndividualNameText: array<string>>>,
        BusinessAddress: array<struct<
            AddressDetails: array<struct<State: array<string>, Postcode: array<string>>>
        >>
    >>,
    LegalEntity array<struct<IndividualName: array<struct<
        NameTitle: array<string>, GivenName: array<string>, FamilyName: array<string>
    >>>>,
    ASICNumber array<struct<_VALUE: string, _ASICNumberType: string>>,
    GST array<struct<_status: string, _GSTStatusFromDate: string>>,
    DGR array<struct<_DGRStatusFromDate: string>>,
    OtherEntity array<struct<
        NonIndividualName: array<struct<NonIndividualNameText: array<string>>>
    >>,
    BusinessName array<struct<OrganisationName: array<string>>>,
    _malformed string
"""
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

# Maps each flattened column to its header in the published CSV files.
CSV_HEADINGS = {
    "abn": "ABN",
    "abn_status": "ABN_Status",
    "abn_from": "ABN_From",
    "last_updated": "ABR_Last_Updated",
    "entity_type_code": "Entity_Type_Code",
    "entity_type_label": "Entity_Type_Label",
    "legal_name": "Legal_Name",
    "legal_name_type": "Legal_Name_Type",
    "state": "State",
    "postcode": "Postcode",
    "given_name": "Given_Name",
    "family_name": "Family_Name",
    "name_title": "Name_Title",
    "asic_number": "ASIC_Number",
    "asic_number_type": "ASIC_Number_Type",
    "gst_status": "GST_Status",
    "gst_from": "GST_From",
    "dgr_from": "DGR_From",
    "trading_names": "Trading_Names",
    "business_names": "Business_Names",
}

# A business's current record is the maximum by these columns, which are also the ones retained.
PRECEDENCE_COLUMNS = (
    "last_updated",
    "file_id",
    "abn_status",
    "abn_from",
    "entity_type_code",
    "legal_name",
    "state",
    "gst_status",
)


def _all_elements(path: str) -> Column:
    """Return all elements at `path`, relative to the record, in document order."""
    root_tag, *child_tags = path.split("/")
    elements = col("parsed")[root_tag]
    for tag in child_tags:
        elements = flatten(array_compact(elements[tag]))
    return elements


def _first_element(path: str) -> Column:
    return get(_all_elements(path), 0)


def _first_child(element: Column, name: str) -> Column:
    return get(element[name], 0)


def _concat_elements(path: str) -> Column:
    return array_join(array_remove(_all_elements(path), ""), "; ")


def _parse_fragment() -> Column:
    """Parse an XML fragment as one record; if it is malformed, split it and parse each part."""

    def parse_record(record: Column) -> Column:
        parsed = from_xml(
            prepare_for_parsing(record, ["ABN", "ASICNumber"]),
            RECORD_SCHEMA,
            _XML_OPTIONS,
        )
        return struct(record.alias("record"), parsed.alias("parsed"))

    def attempt_parse(acc: Column, is_retry: Column) -> Column:
        xml_texts = when(
            is_retry, split_malformed_element("record", RECORD_TAG)
        ).otherwise(array("record"))
        should_parse = ~is_retry | acc[0]["parsed"]["_malformed"].isNotNull()
        return when(should_parse, transform(xml_texts, parse_record)).otherwise(acc)

    initial_value = lit(None).cast(
        f"array<struct<record: string, parsed: struct<{RECORD_SCHEMA}>>>"
    )
    return aggregate(lit([False, True]), initial_value, attempt_parse)


def parse_records(fragments: DataFrame) -> DataFrame:
    """Parse XML fragments into flat records. `damaged` is null for unreadable fragments.

    If a record is truncated inside a comment, CDATA section or processing instruction, its fragment
    may also contain later records, which are recovered. `position` orders the records within a
    file. The raw `record` text is kept only for malformed records.
    """
    abn = _first_element("ABN")
    asic = _first_element("ASICNumber")
    gst = _first_element("GST")
    entity_type = _first_element("EntityType")
    company = _first_element("MainEntity/NonIndividualName")
    address = _first_element("MainEntity/BusinessAddress/AddressDetails")
    person = _first_element("LegalEntity/IndividualName")
    columns = {
        "abn": get_element_text(abn),
        "abn_status": abn["_status"],
        "abn_from": abn["_ABNStatusFromDate"],
        "last_updated": col("parsed._recordLastUpdatedDate"),
        "entity_type_code": _first_child(entity_type, "EntityTypeInd"),
        "entity_type_label": _first_child(entity_type, "EntityTypeText"),
        "legal_name": _first_child(company, "NonIndividualNameText"),
        "legal_name_type": company["_type"],
        "state": _first_child(address, "State"),
        "postcode": _first_child(address, "Postcode"),
        "given_name": _first_child(person, "GivenName"),
        "family_name": _first_child(person, "FamilyName"),
        "name_title": _first_child(person, "NameTitle"),
        "asic_number": get_element_text(asic),
        "asic_number_type": asic["_ASICNumberType"],
        "gst_status": gst["_status"],
        "gst_from": gst["_GSTStatusFromDate"],
        "dgr_from": _first_element("DGR")["_DGRStatusFromDate"],
        "trading_names": _concat_elements(
            "OtherEntity/NonIndividualName/NonIndividualNameText"
        ),
        "business_names": _concat_elements("BusinessName/OrganisationName"),
    }
    is_malformed = when(col("record").isNotNull(), col("parsed._malformed").isNotNull())
    exploded = fragments.select("file_id", "position", posexplode(_parse_fragment()))
    return exploded.select("file_id", "position", "pos", "col.*").select(
        "file_id",
        array("position", "pos").alias("position"),
        *(null_if_empty(expr).alias(name) for name, expr in columns.items()),
        is_malformed.alias("damaged"),
        when(is_malformed, col("record")).alias("record"),
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Select the well-formed records from `parse_records` output, keeping duplicates."""
    return parsed.filter(~col("damaged")).drop("position", "damaged", "record")


def select_malformed_records(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Select the raw text and source file of each malformed record."""
    return (
        parsed.filter("damaged")
        .join(files, "file_id")
        .select("file_id", "path", "record")
    )


def file_report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Report each file's status: 'ok', 'damaged', or 'error' if it could not be fully read.

    `output_name` is the file name to use for its CSV export.
    """
    totals = parsed.groupBy("file_id").agg(
        count_if(~col("damaged")).alias("row_count"),
        count_if("damaged").alias("damaged_count"),
        bool_or(col("damaged").isNull()).alias("unreadable"),
    )
    status = (
        when(col("unreadable"), "error")
        .when(col("damaged_count") > 0, "damaged")
        .otherwise("ok")
    )
    output_name = format_string(
        "%s__%s.csv",
        or_default(path_segment("path", -2), ""),
        strip_extension(path_segment("path", -1)),
    )
    return (
        files.join(totals, "file_id", "left")
        .fillna(0, ["row_count", "damaged_count"])
        .select(
            "file_id",
            "path",
            output_name.alias("output_name"),
            status.alias("status"),
            "row_count",
            "damaged_count",
        )
    )


def publication_report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Extend `file_report` with whether each file is `published` under its `output_name`.

    If names collide, the highest `file_id` is published and the others get the status 'name_clash'.
    A file that is completely unreadable or has an invalid output name gets the status 'error'.
    """
    status = col("status")
    has_valid_name = is_valid_file_name(col("output_name"))
    report = file_report(parsed, files).withColumn(
        "contends", has_valid_name & ((status != "error") | (col("row_count") > 0))
    )
    max_file_ids = (
        report.filter("contends")
        .groupBy("output_name")
        .agg(F.max("file_id").alias("winner"))
    )
    is_published = col("contends") & (col("file_id") == col("winner"))
    status = (
        when(is_published, status)
        .when(col("contends"), "name_clash")
        .otherwise("error")
    )
    return (
        join_aggregated(report, max_file_ids, "output_name", "left")
        .withColumns({"status": status, "published": is_published})
        .drop("contends", "winner")
    )


def build_csv_lines(parsed: DataFrame, published: DataFrame) -> DataFrame:
    """Build `name`, `position` and `line` for each published file's header and valid records."""
    output_names = published.select("file_id", col("output_name").alias("name"))
    header = format_csv_line([lit(heading) for heading in CSV_HEADINGS.values()]).alias(
        "line"
    )
    line = format_csv_line([col(column) for column in CSV_HEADINGS]).alias("line")
    records = parsed.filter(~col("damaged")).select("file_id", "position", line)
    return records.join(output_names, "file_id").unionByName(
        output_names.select("*", header), True
    )


def build_current_register(
    records: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each ABN, optionally merging with `existing` rows.

    All values come from that one record. It is selected with a max aggregation, so the result does
    not depend on file order, batching or duplicates.
    """
    candidates = records.filter(col("abn").isNotNull()).select(
        "abn", *PRECEDENCE_COLUMNS
    )
    if existing is not None:
        candidates = candidates.unionByName(existing)
    return get_latest_per_key(candidates, ["abn"], PRECEDENCE_COLUMNS)


def network_adoption(register: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute the share of active businesses on the network, by state and entity type."""
    return (
        register.filter(col("abn_status") == ACTIVE)
        .join(get_listed_abns(participants), "abn", "left")
        .groupBy(
            *(or_unknown(name).alias(name) for name in ("state", "entity_type_code"))
        )
        .agg(count("*").alias("businesses"), count("listed").alias("on_network"))
        .withColumn("share", col("on_network") / col("businesses"))
    )


def inactive_sender_exposure(
    messages: DataFrame, invoices: DataFrame, register: DataFrame
) -> DataFrame:
    """Aggregate invoices accepted from senders with an already cancelled ABN, summing each once."""
    abn_from = col("abn_from")
    cancelled_on = concat_ws(
        "-", abn_from.substr(1, 4), abn_from.substr(5, 2), abn_from.substr(7, 2)
    )
    cancelled = register.filter(
        (col("abn_status") == CANCELLED) & abn_from.rlike(r"\A\d{8}\z")
    ).select(
        col("abn").alias("sender_abn"),
        cancelled_on.try_cast("date").alias("cancelled_on"),
    )
    accepted = (
        rename_message_keys(filter_by_state(messages, ACCEPTED))
        .filter(col("legal_entity_id").isNotNull())
        .withColumn("sender_abn", extract_abn("sender_value"))
    )
    return (
        join_aggregated(accepted, cancelled, "sender_abn")
        .filter(event_time().cast("date") >= col("cancelled_on"))
        .groupBy("legal_entity_id", "sender_abn", "cancelled_on", "invoice_id")
        .count()
        .join(rename_invoice_keys(invoices), "invoice_id")
        .withColumn("currency_code", or_unknown("currency_code"))
        .groupBy("legal_entity_id", "sender_abn", "currency_code", "cancelled_on")
        .agg(
            F.sum("count").alias("message_count"),
            count("*").alias("invoice_count"),
            F.sum("total_invoice_amount").alias("total_amount"),
        )
    )
