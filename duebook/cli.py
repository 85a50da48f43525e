"""Command-line interface with one subcommand per job.

Each command is a function whose first parameter is the SparkSession. Every other parameter maps to
the `OPTIONS` entry of the same name, and is a required option unless it has a default.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from duebook.jobs import (
    catalog,
    dashboard,
    directory,
    invoices,
    migration,
    register,
    risk,
    trees,
    upgrade,
    workflow,
)
from duebook.operators.lookups import Lookup, lookup_records
from duebook.operators.notices import DEFAULT_TEMPLATE, NoticeTemplate
from duebook.operators.records import NEW, OLD, select_side_records
from duebook.operators.selection import Selection
from duebook.operators.supplier_invoice import DEFAULT_SETTINGS, RequestSettings
from duebook.operators.trees import spellings
from duebook.queries import get_standard_queries
from duebook.session import get_session
from duebook.sources import database_dump, jdbc, register_xml
from duebook.sources.folders import list_folder, read_folder
from duebook.sources.outputs import Output, Version
from duebook.sources.specs import read_spec_files, read_spec_lines, read_stored_specs
from duebook.sources.tables import Tables
from duebook.streaming import documents, escalation, traffic


def _fraction(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


def _json_file_type(factory: Callable[..., object]) -> Callable[[str], object]:
    """Return an argparse type that loads a local JSON file and passes it to `factory` as kwargs."""

    def load(path: str) -> object:
        try:
            return factory(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, ValueError, TypeError) as error:
            raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from None

    return load


_DATABASE_FILE_HELP = (
    'JSON file such as {"url": "jdbc:...", "properties": {"user": "..."}}'
)

OPTIONS = {
    "data": {"help": "folder that holds the input tables"},
    "out": {"help": "folder to publish to"},
    "name": {
        "help": "a name from `list`",
        "choices": sorted(get_standard_queries()),
        "metavar": "NAME",
    },
    "folder": {"help": "folder of input files"},
    "folders": {"help": "folders of input files", "nargs": "+"},
    "landing": {"help": "folder in which files arrive"},
    "manifests": {
        "help": "folder of text files that name the landed files, one to a line"
    },
    "manifest_folders": {
        "help": "a folder of manifests for each of the folders",
        "nargs": "+",
    },
    "keep": {"help": "how many of the newest versions must stay readable", "type": int},
    "lookups": {
        "help": 'JSON file such as {"a name": {"table": "t", "column": "c", "values": [1]}}',
        "type": _json_file_type(
            lambda **configs: [Lookup(name, **configs[name]) for name in configs]
        ),
    },
    "start": {"help": "start of the window", "type": datetime.fromisoformat},
    "end": {"help": "end of the window, not included", "type": datetime.fromisoformat},
    "as_of": {
        "help": "the moment that counts as now, in UTC",
        "type": datetime.fromisoformat,
    },
    "cutoff": {
        "help": "learn from before this date, score from it on",
        "type": date.fromisoformat,
    },
    "model": {"help": "output folder of `train-risk-model`"},
    "penalty_rate": {
        "help": "annual rate as a fraction, such as 0.10",
        "type": _fraction,
    },
    "company": {"help": "only this company", "type": int},
    "companies": {"help": "only these companies", "type": int, "nargs": "+"},
    "vendor_abns": {"help": "only vendors with these business numbers", "nargs": "+"},
    "vendor_names": {"help": "only vendors with these names", "nargs": "+"},
    "po_numbers": {"help": "only these purchase orders", "nargs": "+"},
    "document_types": {"help": "only these document types", "nargs": "+"},
    "sources": {"help": "only ledger entries captured in these ways", "nargs": "+"},
    "template": {
        "help": "JSON file of notice wording",
        "type": _json_file_type(NoticeTemplate),
    },
    "settings": {
        "help": "JSON file of request settings",
        "type": _json_file_type(RequestSettings),
    },
    "specs": {"help": "folder of <table>.json specs, in place of the stored ones"},
    "generated_specs": {
        "help": "specs from `compare-schemas`, in place of the stored ones"
    },
    "run_id": {
        "help": "name of this run; running it again skips the tables that are done"
    },
    "migrated": {"help": "output folder of `migrate`"},
    "table": {"help": "database table"},
    "tables": {"help": "database tables", "nargs": "+"},
    "columns": {"help": "columns to copy beside the id", "nargs": "+"},
    "source": {"help": _DATABASE_FILE_HELP, "type": _json_file_type(jdbc.Database)},
    "destination": {
        "help": _DATABASE_FILE_HELP,
        "type": _json_file_type(jdbc.Database),
    },
    "db_id": {"help": "name of the tenant database"},
    "side": {
        "help": "whether it is from before or after the upgrade",
        "choices": (OLD, NEW),
    },
    "old_tree": {"help": "folder of the old source tree"},
    "new_tree": {"help": "folder of the new source tree"},
    "old_name": {"help": "the product name to replace"},
    "new_name": {"help": "the product name to put in its place"},
    "rename_paths": {"help": "rename files and folders too", "action": "store_true"},
}

COMMANDS: dict[str, Callable[..., object]] = {}


def command(function: Callable[..., object]) -> Callable[..., object]:
    """Register a function as a subcommand, using its name with hyphens for underscores."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def report(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> Version | None:
    """Run a standard report and show its first rows, or publish the full result with --out."""
    report_df = get_standard_queries()[name](spark, data)
    return Output(spark, out).publish(**{name: report_df}) if out else report_df.show()


@command
def refresh_dashboard(
    spark: SparkSession,
    data: str,
    out: str,
    start: datetime,
    end: datetime,
    as_of: datetime,
    penalty_rate: Decimal,
    companies: Sequence[int] | None = None,
    vendor_abns: Sequence[str] | None = None,
    vendor_names: Sequence[str] | None = None,
    po_numbers: Sequence[str] | None = None,
    document_types: Sequence[str] = Selection.document_types,
    sources: Sequence[str] = Selection.sources,
) -> Version:
    """Publish all panels of the e-invoice dashboard."""
    report_filter = Selection(
        start,
        end,
        companies,
        vendor_abns,
        vendor_names,
        po_numbers,
        document_types,
        sources,
    )
    panels = dashboard.Dashboard(
        Tables(spark, data), report_filter, as_of.date(), penalty_rate
    )
    return dashboard.refresh_dashboard(panels, out)


@command
def train_risk_model(spark: SparkSession, data: str, out: str, cutoff: date) -> Version:
    """Train and evaluate the late-payment model."""
    return risk.train_late_payment_model(Tables(spark, data), out, cutoff)


@command
def score_invoices(
    spark: SparkSession, data: str, model: str, out: str, cutoff: date
) -> Version:
    """Score invoices with a trained late-payment model."""
    scores_df = risk.score_invoices(
        Tables(spark, data), Output(spark, model).current(), cutoff
    )
    return Output(spark, out).publish(scores=scores_df)


@command
def export_register(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    manifest_folders: Sequence[str] | None = None,
) -> Version:
    """Convert folders of business-register XML to CSV, one output per file."""
    source = register_xml.from_folders(spark, folders, manifests=manifest_folders)
    return register.export_register(source, out)


@command
def publish_register_csv(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    manifest_folders: Sequence[str] | None = None,
) -> Version:
    """Convert folders of business-register XML to one folder of CSVs named after the inputs."""
    source = register_xml.from_folders(spark, folders, manifests=manifest_folders)
    return register.publish_register_csv(source, out)


@command
def decode_register(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    manifest_folders: Sequence[str] | None = None,
) -> Version:
    """Decode folders of business-register XML in mixed encodings into one UTF-8 table."""
    source = register_xml.from_folders(spark, folders, manifests=manifest_folders)
    return register.decode_register(source, out)


@command
def merge_register(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    manifest_folders: Sequence[str] | None = None,
) -> Version:
    """Merge folders of business-register XML into the table of current businesses."""
    source = register_xml.from_folders(spark, folders, manifests=manifest_folders)
    return register.merge_register(source, out)


@command
def export_archives(
    spark: SparkSession, folder: str, out: str, manifests: str | None = None
) -> Version:
    """Extract the register records in a folder of ZIP archives to CSV."""
    return register.export_archives(spark, folder, out, manifests=manifests)


@command
def export_invoices(
    spark: SparkSession,
    folder: str,
    out: str,
    settings: RequestSettings = DEFAULT_SETTINGS,
    manifests: str | None = None,
) -> Version:
    """Convert a folder of JSON invoices to outbound XML requests."""
    return invoices.export_supplier_invoices(
        spark, folder, out, settings, manifests=manifests
    )


@command
def queue_invoices(
    spark: SparkSession,
    data: str,
    out: str,
    settings: RequestSettings = DEFAULT_SETTINGS,
) -> Version:
    """Queue one request for each landed invoice not processed by a previous run."""
    return invoices.queue_invoice_requests(
        Tables(spark, data).files("invoice"), out, settings
    )


@command
def escalate(
    spark: SparkSession,
    data: str,
    out: str,
    as_of: datetime,
    companies: Sequence[int] | None = None,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> Version:
    """Queue notices for stalled vouchers and mark them handled."""
    return workflow.escalate_stalled_vouchers(
        Tables(spark, data), out, as_of, companies, template
    )


@command
def notify_managers(
    spark: SparkSession,
    data: str,
    out: str,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> Version:
    """Queue the missing-claim notice to the manager of each voucher's owner."""
    return workflow.queue_manager_notices(Tables(spark, data), out, template)


@command
def notify_owners(
    spark: SparkSession,
    data: str,
    out: str,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> Version:
    """Queue the missing-claim notice to each voucher's owner."""
    return workflow.queue_owner_notices(Tables(spark, data), out, template)


@command
def backfill_order_numbers(spark: SparkSession, data: str, out: str) -> Version:
    """Backfill missing order numbers on vouchers."""
    return workflow.backfill_order_numbers(Tables(spark, data), out)


@command
def propagate_vendor_field(spark: SparkSession, data: str, out: str) -> Version:
    """Copy each vendor's class to its purchase orders."""
    return workflow.propagate_vendor_field(Tables(spark, data), out)


@command
def reconcile_users(spark: SparkSession, data: str, out: str) -> Version:
    """Compare application users with the directory snapshot."""
    inputs = Tables(spark, data)
    return directory.reconcile_users(
        inputs.identities("user"), directory.get_directory(inputs), out
    )


@command
def archive_orphans(spark: SparkSession, data: str, out: str) -> Version:
    """Deactivate users who are no longer in the directory, along with their contacts."""
    inputs = Tables(spark, data)
    snapshot = directory.get_directory(inputs)
    return directory.archive_orphans(
        inputs.identities("user"), inputs.partners, snapshot, out
    )


@command
def dump_database(
    spark: SparkSession,
    source: jdbc.Database,
    db_id: str,
    side: str,
    out: str,
    tables: Sequence[str] = (),
) -> Version:
    """Dump a PostgreSQL database's catalog and the records of the selected tables."""
    dump_df = database_dump.dump_database(spark, source, db_id, side, tables)
    return Output(spark, out).publish(db_dumps=dump_df)


@command
def copy_table(
    spark: SparkSession,
    source: jdbc.Database,
    destination: jdbc.Database,
    table: str,
    columns: Sequence[str],
    company: int | None = None,
) -> None:
    """Copy selected columns of a table from one database to another."""
    jdbc.copy_table(spark, source, destination, table, columns, company)


@command
def snapshot_catalogs(spark: SparkSession, data: str, out: str) -> Version:
    """Publish the catalogs of all dumped databases as typed tables."""
    return catalog.snapshot_catalogs(Tables(spark, data).dumps, out)


@command
def compare_schemas(spark: SparkSession, data: str, out: str) -> Version:
    """Publish the schema differences of all databases, with their migration specs."""
    return catalog.compare_schemas(Tables(spark, data).dumps, out)


@command
def migrate(
    spark: SparkSession,
    data: str,
    out: str,
    company: int | None = None,
    tables: Sequence[str] | None = None,
    specs: str | None = None,
    generated_specs: str | None = None,
    run_id: str | None = None,
) -> list[Version]:
    """Migrate records from the old databases to the new ones using mapping specs."""
    inputs = Tables(spark, data)
    if specs and generated_specs:
        raise ValueError("Give either --specs or --generated-specs.")
    if generated_specs:
        mapping_specs = read_spec_lines(spark, generated_specs)
    else:
        mapping_specs = (
            read_spec_files(spark, specs) if specs else read_stored_specs(inputs)
        )
    versions = migration.migrate_databases(
        inputs.dumps, mapping_specs, out, company, tables, run_id
    )
    return list(versions.values())


@command
def migrate_in_waves(
    spark: SparkSession, data: str, out: str, specs: str | None = None
) -> Version:
    """Migrate each database's companies sequentially, or resume an interrupted run."""
    inputs = Tables(spark, data)
    mapping_specs = (
        read_spec_files(spark, specs) if specs else read_stored_specs(inputs)
    )
    return migration.migrate_in_waves(inputs.dumps, mapping_specs, out).current()


@command
def extract_company(spark: SparkSession, data: str, company: int, out: str) -> Version:
    """Extract a company from every old database, with all records that it depends on."""
    return migration.extract_company(Tables(spark, data).dumps, company, out)


@command
def compact(spark: SparkSession, out: str, keep: int = 1) -> None:
    """Compact an output's upserted tables and print the expired folders that can be deleted."""
    output = Output(spark, out)
    output.compact()
    for folder in output.expire(keep):
        print(folder)


@command
def load_migrated(
    spark: SparkSession,
    migrated: str,
    db_id: str,
    destination: jdbc.Database,
    tables: Sequence[str],
) -> None:
    """Load migrated tables into one live database, in the order given."""
    for table in tables:
        version = migration.get_table_output(spark, migrated, table).current()
        migration.load_migrated(version, table, db_id, destination)


@command
def migrate_by_catalog(
    spark: SparkSession, data: str, out: str, tables: Sequence[str]
) -> Version:
    """Migrate tables using specs generated from each database's catalogs."""
    return migration.migrate_by_catalog(Tables(spark, data).dumps, out, tables)


@command
def upgrade_databases(spark: SparkSession, data: str, out: str) -> Version:
    """Clean, rewrite and rekey the records of every old database in one run."""
    return upgrade.upgrade_databases(Tables(spark, data).dumps, out)


@command
def look_up_records(
    spark: SparkSession, data: str, lookups: Sequence[Lookup], out: str, side: str = OLD
) -> Version:
    """Publish the records that match a value, a list of values or a key inside a column."""
    matched_df = lookup_records(
        select_side_records(Tables(spark, data).dumps, side), lookups
    )
    return Output(spark, out).publish(records=matched_df)


@command
def rewrite_definitions(spark: SparkSession, data: str, out: str) -> Version:
    """Rewrite stored views and actions from tree to list."""
    return upgrade.rewrite_definitions(Tables(spark, data).dumps, out)


@command
def clean_tables(spark: SparkSession, data: str, out: str) -> Version:
    """Drop, rename and delete data that is incompatible with the next version."""
    return upgrade.clean_tables(Tables(spark, data).dumps, out)


@command
def upgrade_accounts(spark: SparkSession, data: str, out: str) -> Version:
    """Convert ledger accounts to the multi-company format."""
    return upgrade.upgrade_accounts(Tables(spark, data).dumps, out)


@command
def convert_views(spark: SparkSession, data: str, out: str) -> Version:
    """Convert the attrs conditions of stored views into expressions."""
    return upgrade.convert_views(Tables(spark, data).dumps, out)


@command
def compare_trees(
    spark: SparkSession, old_tree: str, new_tree: str, out: str
) -> Version:
    """List the files, folders and modules missing from either source tree."""
    return trees.compare_trees(
        list_folder(spark, old_tree), list_folder(spark, new_tree), out
    )


@command
def list_custom_modules(
    spark: SparkSession, old_tree: str, new_tree: str, out: str
) -> Version:
    """List the modules that exist only in the old source tree."""
    old_listing = list_folder(spark, old_tree)
    new_listing = list_folder(spark, new_tree)
    return trees.list_custom_modules(old_listing, new_listing, out)


@command
def rebrand(
    spark: SparkSession,
    folder: str,
    old_name: str,
    new_name: str,
    out: str,
    rename_paths: bool = False,
) -> Version:
    """Write a copy of a source tree with a product name replaced."""
    tree = read_folder(spark, folder)
    renames = spellings(old_name, new_name)
    return trees.rebrand_corpus(
        tree, out, renames, rename_paths=rename_paths, as_files=True
    )


@command
def ingest_participants(
    spark: SparkSession, landing: str, out: str, manifests: str | None = None
) -> Version | None:
    """Append newly landed directory pages to the participant CSV."""
    return documents.ingest_participants(
        spark, landing, out, manifests=manifests
    ).latest()


@command
def enrich_invoices(
    spark: SparkSession, landing: str, out: str, manifests: str | None = None
) -> Version | None:
    """Add tax codes to newly landed invoice documents."""
    return documents.enrich_invoices(spark, landing, out, manifests=manifests).latest()


@command
def count_messages(spark: SparkSession, landing: str, out: str) -> Version | None:
    """Update the daily message counts."""
    return traffic.count_messages(spark, landing, out).latest()


@command
def track_failures(
    spark: SparkSession, data: str, landing: str, out: str
) -> Version | None:
    """Update the attempt counts and latest responses of failed deliveries."""
    return traffic.track_delivery_failures(
        Tables(spark, data).deliveries, landing, out
    ).latest()


@command
def escalate_once(
    spark: SparkSession,
    data: str,
    landing: str,
    out: str,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> Version | None:
    """Escalate newly due vouchers in the landed voucher snapshots."""
    return escalation.escalate_once(
        Tables(spark, data), landing, out, template
    ).latest()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "duebook", description="Accounts-payable jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the standard reports.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the folder of each current output version."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    if name == "list":
        for report_name, query in get_standard_queries().items():
            print(f"{report_name:30}{query.__doc__}")
        return 0
    try:
        published = COMMANDS[name](get_session(f"duebook {name}"), **options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"duebook {name}: {error}\n")
    for version in [published] if isinstance(published, Version) else published or ():
        print(version.folder)
    return 0
