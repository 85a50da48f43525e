"""Incremental ingestion of JSON directory pages and invoice documents from landing folders.

See `runner.publish_files` for how new files are discovered, with or without `manifests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.operators import tax
from duebook.operators.participants import ABN_SCHEME, parse_pages, extract_participants
from duebook.plans.lineage import materialize
from duebook.sources.folders import FileIdRule, hash_of_path
from duebook.sources.formats import CSV
from duebook.sources.outputs import Output, TableWriteSpec, Version
from duebook.streaming.runner import DOCUMENTS_PER_BATCH, publish_files


def ingest_participants(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    scheme: str = ABN_SCHEME,
    file_id: FileIdRule = hash_of_path,
    files_per_batch: int = DOCUMENTS_PER_BATCH,
    manifests: str | None = None,
) -> Output:
    """Append the participants in new directory pages to the `participants` CSV table.

    The `pages` table lists every page with a `parsed` flag.
    """

    def write_batch(files: DataFrame, version: Version) -> None:
        pages = materialize(parse_pages(files))
        version.write_all(
            participants=TableWriteSpec(extract_participants(pages, scheme), CSV),
            pages=pages.select(
                "file_id", "path", col("page").isNotNull().alias("parsed")
            ),
        )

    output = Output(spark, output_dir)
    publish_files(landing, output, write_batch, file_id, files_per_batch, manifests)
    return output


def read_participants(output: Output) -> DataFrame:
    """Read all participants ingested so far."""
    return output.read_appended("participants", CSV).fillna("")


def enrich_invoices(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    tax_codes: tax.TaxCodes = tax.TAX_CODES,
    file_id: FileIdRule = hash_of_path,
    files_per_batch: int = DOCUMENTS_PER_BATCH,
    manifests: str | None = None,
) -> Output:
    """Enrich new invoice documents with tax data and append them to the `documents` table.

    The `json` column holds the enriched document if `status` is 'ok', otherwise an error record.
    """

    def write_batch(files: DataFrame, version: Version) -> None:
        enriched = tax.enrich_with_tax(tax.validate_documents(files), tax_codes)
        documents = tax.select_tax_headers(
            enriched, "path", tax.build_enriched_json().alias("json")
        )
        version.write("documents", documents)

    output = Output(spark, output_dir)
    publish_files(landing, output, write_batch, file_id, files_per_batch, manifests)
    return output
