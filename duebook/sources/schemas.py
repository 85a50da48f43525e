"""Declared schemas of the input tables. Timestamps are in UTC, and business numbers are strings."""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLES = {
    # Message envelopes received from the e-invoicing network.
    "messages": """
        id long, document_id string, legal_entity_id long, attached_invoice_id long,
        message_state string, sender_value string, receiver_value string, type_ string,
        rejected_reason string, offset_date_time timestamp_ntz, created_date_time timestamp_ntz,
        receipts array<struct<sender_party_name: string, extracted_fields: string>>
    """,
    # Message deliveries to receivers. Here `document_id` is a foreign key to `messages.id`.
    "deliveries": """
        id long, document_id long, delivered boolean, deliverydate timestamp_ntz,
        pushed_to_erp boolean, tries int, erp_tries int, updated_date_time timestamp_ntz,
        processed boolean
    """,
    # Delivery attempt log. IDs increase over time, and duplicate rows are possible.
    "delivery_attempts": "id long, id_message_del long, response string",
    # Invoices parsed from messages.
    "invoices": """
        id long, document_type string, invoice_number string, invoice_external_id string,
        access_point_received_date timestamp_ntz, payment_due_date date,
        amount_without_tax decimal(18,2), tax_amount decimal(18,2),
        total_invoice_amount decimal(18,2), currency_code string, approved_status string,
        paid_status string, erp_date_approved timestamp_ntz, erp_date_paid timestamp_ntz
    """,
    # Received invoices before they are posted to the ledger.
    "vouchers": """
        id long, company_id long, order_number_id long, create_date timestamp_ntz,
        payment_date date, state string, order_number string, reference string,
        type_of_match string, contract_id long, contract_claim_matched boolean,
        invoice_owner long, next_approver_assigned_date timestamp_ntz, custom_10 string,
        document_id string, display_name string, total_amount_incl_vat decimal(18,2)
    """,
    # Ledger entries.
    "ledger_moves": """
        id long, company_id long, partner_id long, currency_id long, voucher_id long,
        invoice_owner long, voucher_document_id string, ref string, invoice_date date,
        invoice_type_e_invoice string, move_type string, state string, payment_state string,
        amount_total decimal(18,2), external_payment_date date, erp_state string,
        erp_response string, create_date timestamp_ntz
    """,
    # Vendors, plus contact records for users and employees.
    "partners": """
        id long, company_id long, country_id long, name string, vat string,
        sanitized_vat string, email string, phone string, custom_1 string, active boolean,
        tag_codes array<string>
    """,
    "purchase_orders": """
        id long, name string, partner_id long, custom_1 string,
        order_lines array<struct<id: long, component_1: string, component_2: string>>
    """,
    # Application users, employees and LDAP directory entries, distinguished by `kind`.
    "identities": """
        id long, kind string, name string, login string, partner_id long, employee_id long,
        user_id long, parent_id long, work_email string, active boolean, user_source string,
        ldap_config_id long, ldap_dn string, group_dns array<string>, attributes string
    """,
    # Currencies, countries, tags, contracts, components, rates, directories and mapping specs.
    "lookups": """
        id long, kind string, code string, name string, parent_code string, external_ref string,
        start_date date, end_date date, daily_rate decimal(12,10), deactivate_attribute string,
        snapshot_complete boolean, spec string
    """,
    # Landing zone: one row per file or folder in each feed.
    "landed_files": """
        file_id long, feed string, path string, is_dir boolean, landed_at timestamp_ntz,
        body string, zip_bytes binary
    """,
    # Catalog objects and records of tenant databases, before and after an upgrade.
    "db_dumps": """
        db_id string, side string, kind string, table_name string, name string,
        definition string, is_nullable string, column_default string, ordinal_position int
    """,
    # The source tree of third-party add-ons: one row per file or folder.
    "addon_files": "file_id long, path string, is_dir boolean, body string",
    # Stored views installed by add-ons in the pre-upgrade databases.
    "addon_views": "view_id long, db_id string, name string, arch_db string",
}

# The `identities` columns populated for each kind, in addition to `id`.
IDENTITY_COLUMNS = {
    "user": (
        "name",
        "login",
        "partner_id",
        "employee_id",
        "active",
        "user_source",
        "ldap_config_id",
        "ldap_dn",
        "group_dns",
    ),
    "employee": ("name", "parent_id", "work_email", "user_id", "partner_id"),
    "entry": ("ldap_config_id", "ldap_dn", "group_dns", "attributes"),
}


class SchemaError(ValueError):
    """An input table does not match its declared schema."""


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches against the declared schema, ignoring extras."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(TABLES[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
