"""Schemas of the twelve input tables."""

TABLE_COLUMNS = {
    "payments": {
        "payment_id": "bigint",
        "charge_id": "bigint",
        "amount": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        "deleted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "charges": {"charge_id": "bigint", "order_id": "bigint", "currency": "string"},
    "order_header": {
        "order_id": "bigint",
        "sample_id": "bigint",
        "customer_id": "bigint",
        "patient_id": "bigint",
        "created_date": "timestamp_ntz",
        "charge_method": "string",
        "barcode": "string",
        "note": "string",
    },
    "order_owner": {"order_ref": "string", "sales_user_id": "bigint"},
    "order_items": {
        "order_id": "bigint",
        "item_type_id": "bigint",
        "markup": "decimal(18,2)",
    },
    "order_attributes": {
        "row_seq": "bigint",
        "order_id": "bigint",
        "attr_key": "string",
        "attr_value": "string",
    },
    "customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
    "samples": {"sample_id": "bigint"},
    "staff": {
        "user_id": "bigint",
        "user_name": "string",
        "role": "string",
        "role_id": "bigint",
    },
    "split_rules": {
        "rule_seq": "bigint",
        "role_id": "bigint",
        "customer_id": "bigint",
        "ratio": "decimal(5,2)",
        "to_role_id": "bigint",
    },
    "exclusion_lists": {"list_name": "string", "entry_text": "string"},
    "profit_payloads": {
        "payload_id": "bigint",
        "origin": "string",
        "barcode": "string",
        "http_status": "int",
        "body": "string",
    },
}

# The unique key of each table. Tables not listed here may contain duplicate rows.
TABLE_KEYS = {
    "payments": "payment_id",
    "charges": "charge_id",
    "order_header": "order_id",
    "order_attributes": "row_seq",
    "customers": "customer_id",
    "samples": "sample_id",
    "staff": "user_id",
    "split_rules": "rule_seq",
    "profit_payloads": "payload_id",
}

# The partition column for payments and orders in a snapshot.
STORED_MONTH = "stored_month"


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )
