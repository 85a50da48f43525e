"""Jobs that transform raw invoice documents into outbound XML requests without sending them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from duebook.operators import submission, supplier_invoice, tax
from duebook.operators.supplier_invoice import DEFAULT_SETTINGS, RequestSettings
from duebook.plans.lineage import materialize, spread
from duebook.sources.folders import (
    FileIdRule,
    list_file_paths,
    hash_of_path,
    read_files,
    write_folder,
)
from duebook.sources.outputs import Output, Version


def export_supplier_invoices(
    spark: SparkSession,
    folder: str,
    out: str,
    settings: RequestSettings = DEFAULT_SETTINGS,
    tax_codes: tax.TaxCodes = tax.TAX_CODES,
    file_id: FileIdRule = hash_of_path,
    manifests: str | None = None,
) -> Version:
    """Validate, enrich and reshape a folder of JSON documents, one per file.

    Publishes the folder `requests`, with `<path>.xml` for each valid document, and the tables
    `quarantine`, `manifest` and `files`, which maps each `file_id` to its path. If `manifests` is
    set, only the files listed there are read, and missing files are quarantined.
    """
    output = Output(spark, out)
    paths = spread(list_file_paths(spark, folder, manifests), "path")
    files = materialize(
        read_files(paths.withColumn("is_dir", lit(False)), folder, file_id)
    )
    validated = tax.validate_documents(files)
    enriched = tax.enrich_with_tax(validated, tax_codes)
    reshaped = supplier_invoice.reshape_invoices(enriched, settings, ["path"])
    requests = supplier_invoice.invoice_request_xml(reshaped, settings).select(
        concat("path", lit(".xml")).alias("path"), col("request_xml").alias("body")
    )
    with output.new_version() as version:
        write_folder(requests, version.path("requests"))
        version.write_all(
            quarantine=tax.invoice_quarantine(validated),
            manifest=supplier_invoice.build_export_manifest(enriched),
            files=files.select("file_id", "path"),
        )
    return version


def queue_invoice_requests(
    files: DataFrame,
    out: str,
    settings: RequestSettings = DEFAULT_SETTINGS,
    tax_codes: tax.TaxCodes = tax.TAX_CODES,
) -> Version:
    """Queue one request for each invoice file that no earlier run has processed.

    Appends to the tables `ledger` (every file and its action), `outbox`, `quarantine` and
    `no_target` (updates that specify no target). All four are committed atomically, so an
    interrupted run loses no requests and a rerun queues no duplicates. `files` may be the full feed
    or only its latest increment.

    The same commit updates two indexes, of processed file IDs and of content digests. Each run
    queries these instead of scanning the ledger of earlier runs.
    """
    output = Output(files.sparkSession, out)
    read_ledger_history = partial(output.read_appended, "ledger")
    with (
        output.new_version() as version,
        version.indexing(
            "handled_files", "file_id", "bigint", read_ledger_history
        ) as file_index,
        version.indexing(
            "handled_texts", "digest", "binary", read_ledger_history
        ) as digest_index,
    ):
        if version.previous:
            files = materialize(file_index.unseen(files))
        validated = tax.validate_documents(files)
        file_metadata = materialize(submission.extract_file_metadata(validated))
        seen_digests = digest_index.seen(file_metadata.select("digest").distinct())
        version.write(
            "ledger", submission.build_ledger_entries(file_metadata, seen_digests)
        )

        ledger = version.read("ledger")
        action = col("action")
        file_index.add(ledger)
        digest_index.add(
            ledger.filter(~action.isin(submission.REPEAT, submission.QUARANTINED))
        )
        queued_files = files.join(
            ledger.filter(~action.isin(*submission.QUEUED)), "file_id", "left_anti"
        )
        enriched = tax.enrich_with_tax(tax.validate_documents(queued_files), tax_codes)
        reshaped = supplier_invoice.reshape_invoices(enriched, settings)
        version.write_all(
            outbox=supplier_invoice.invoice_request_xml(reshaped, settings),
            quarantine=tax.invoice_quarantine(validated),
            no_target=ledger.filter(action == submission.NO_TARGET).select(
                "file_id", "landed_at"
            ),
        )
    return version
