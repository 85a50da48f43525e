"""Pure-Python reference implementation of register extraction, used to verify the Spark jobs."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from tests.support import read_feed_rows

# Maps each flattened column to an element path and a selector: an attribute (@), a child element,
# or "." for the element's own text.
REGISTER_COLUMNS = {
    "abn": ("ABN", "."),
    "abn_status": ("ABN", "@status"),
    "abn_from": ("ABN", "@ABNStatusFromDate"),
    "last_updated": (".", "@recordLastUpdatedDate"),
    "entity_type_code": ("EntityType", "EntityTypeInd"),
    "entity_type_label": ("EntityType", "EntityTypeText"),
    "legal_name": ("MainEntity/NonIndividualName", "NonIndividualNameText"),
    "legal_name_type": ("MainEntity/NonIndividualName", "@type"),
    "state": ("MainEntity/BusinessAddress/AddressDetails", "State"),
    "postcode": ("MainEntity/BusinessAddress/AddressDetails", "Postcode"),
    "given_name": ("LegalEntity/IndividualName", "GivenName"),
    "family_name": ("LegalEntity/IndividualName", "FamilyName"),
    "name_title": ("LegalEntity/IndividualName", "NameTitle"),
    "asic_number": ("ASICNumber", "."),
    "asic_number_type": ("ASICNumber", "@ASICNumberType"),
    "gst_status": ("GST", "@status"),
    "gst_from": ("GST", "@GSTStatusFromDate"),
    "dgr_from": ("DGR", "@DGRStatusFromDate"),
}
REGISTER_LISTS = {
    "trading_names": "OtherEntity/NonIndividualName/NonIndividualNameText",
    "business_names": "BusinessName/OrganisationName",
}
ARCHIVE_PATHS = (
    "ABN",
    "EntityType/EntityTypeText",
    "MainEntity/LegalName",
    "GST/GSTStatus",
    "GST/GSTRegistrationDate",
)


def flatten(text: str) -> dict | None:
    """Flatten the record at the start of `text`, or return None if it is malformed."""
    record_match = re.match(r"<ABR[^<>]*/>|.*?</ABR\s*>", text, re.DOTALL)
    try:
        return _extract_values(
            ElementTree.fromstring(record_match[0] if record_match else "")
        )
    except ElementTree.ParseError:
        return None


def _extract_values(root: ElementTree.Element) -> dict:
    values = dict.fromkeys(REGISTER_COLUMNS)
    for column, (path, selector) in REGISTER_COLUMNS.items():
        for element in root.findall(path)[:1]:
            values[column] = (
                element.get(selector[1:])
                if selector[0] == "@"
                else element.findtext(selector)
            )
    for column, path in REGISTER_LISTS.items():
        values[column] = "; ".join(
            filter(None, (name.text for name in root.iterfind(path)))
        )
    return {column: value or None for column, value in values.items()}


def parse_records(body: str | None) -> list[dict | None]:
    """Parse the file as one document, falling back to splitting on start tags if malformed."""
    try:
        return [
            _extract_values(element)
            for element in ElementTree.fromstring(body or "").iter("ABR")
        ]
    except ElementTree.ParseError:
        return [flatten(text) for text in re.split(r"(?=<ABR[\s/>])", body or "")[1:]]


def count_records(body: str | None) -> tuple[int, int]:
    """Return the counts of well-formed and malformed records."""
    records = parse_records(body)
    return len(records) - records.count(None), records.count(None)


def read_register_files(folder: str) -> list[dict]:
    return [
        row
        for row in read_feed_rows(folder, "register")
        if row["path"].lower().endswith(".xml")
    ]


def read_register_rows(folder: str) -> list[dict]:
    return [
        {"file_id": file["file_id"], **values}
        for file in read_register_files(folder)
        for values in filter(None, parse_records(file["body"]))
    ]


def get_current_businesses(folder: str) -> dict[str, dict]:
    """Return the latest record for each ABN, projected to the columns of the current table."""
    sort_columns = "last_updated file_id abn_status abn_from entity_type_code legal_name state gst_status"
    rows = [
        {name: row[name] for name in ["abn", *sort_columns.split()]}
        for row in read_register_rows(folder)
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row.values()])
    return {row["abn"]: row for row in rows if row["abn"] is not None}


def read_archive_rows(folder: str) -> Iterator[tuple]:
    for file in read_feed_rows(folder, "register_zip"):
        content = io.BytesIO(file["zip_bytes"] or b"")
        if not zipfile.is_zipfile(content):
            continue
        archive = zipfile.ZipFile(content)
        for name in filter(re.compile(r"[^/]*\.xml").fullmatch, archive.namelist()):
            try:
                elements = ElementTree.fromstring(archive.read(name)).iterfind(".//ABR")
            except ElementTree.ParseError:
                continue
            for element in elements:
                yield file["file_id"], name, *(
                    element.findtext(p, "") for p in ARCHIVE_PATHS
                )
