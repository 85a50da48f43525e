"""Flatten JSON result pages from the e-invoicing network directory into one row per participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline, lit, try_variant_get

from duebook.functions import variants as V
from duebook.functions.text import extract_abn

# The network's identifier scheme for Australian Business Numbers.
ABN_SCHEME = "0151"

PAGE_SCHEMA = """struct<matches: array<struct<
    participantID: struct<value: string>,
    docTypes: array<struct<value: string>>,
    entities: array<struct<
        name: array<struct<name: string, language: string>>,
        countryCode: string,
        regDate: string,
        geoInfo: string,
        identifiers: array<struct<scheme: string, value: string>>
    >>
>>>"""

# SQL expressions that flatten a match and its first entity, keyed by output column.
_COLUMN_EXPRESSIONS = {
    "abn": "abn",
    "entity_name": "get(entity.name, 0).name",
    "language": "get(entity.name, 0).language",
    "country": "entity.countryCode",
    "registered_on": "entity.regDate",
    "geo_info": "entity.geoInfo",
    "identifiers": """array_join(transform(
        entity.identifiers, id -> coalesce(id.scheme, '') || ':' || coalesce(id.value, '')
    ), '; ')""",
    "document_types": "array_join(docTypes.value, '; ', '')",
}


def parse_pages(files: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `page`, which is null unless the body is a JSON object.

    A field that does not match the schema becomes null without affecting the rest of the page.
    """
    page = try_variant_get("document", V.path(), PAGE_SCHEMA)
    pages = V.with_values(
        V.parse_documents(files, "body", exact_numbers=False), page=page
    )
    return pages.drop("body", "document", "lifted")


def extract_participants(pages: DataFrame, scheme: str = ABN_SCHEME) -> DataFrame:
    """Explode `parse_pages` output into one row per match in `scheme`.

    Duplicates are kept, and missing values become ''.
    """
    participant_id = col("participantID.value")
    columns = (
        f"coalesce({expr}, '') AS {name}" for name, expr in _COLUMN_EXPRESSIONS.items()
    )
    return (
        pages.select("file_id", inline("page.matches"))
        .filter(participant_id.startswith(f"{scheme}:"))
        .withColumns({"abn": extract_abn(participant_id), "entity": get("entities", 0)})
        .selectExpr("file_id", *columns)
    )


def participant_flatten(files: DataFrame, scheme: str = ABN_SCHEME) -> DataFrame:
    """Parse a file table of directory pages and extract the participants."""
    return extract_participants(parse_pages(files), scheme)


def get_listed_abns(participants: DataFrame) -> DataFrame:
    """Return each distinct `abn` on the network with a `listed` flag, for use in a left join."""
    return participants.select("abn").distinct().withColumn("listed", lit(True))
