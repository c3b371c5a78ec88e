"""Declared source table schemas. Timestamps are in UTC; all columns except IDs are nullable."""

INVOICE = (
    "id bigint, amount decimal(18,2), payer_id string, payer_ip string, "
    "created_at timestamp_ntz, finished_at timestamp_ntz, status_id int, client_id bigint, "
    "currency_id bigint, engine_id bigint, order_type_id bigint, extra string"
)
PAYOUT_ATTEMPT = (
    "id bigint, order_id bigint, amount decimal(18,2), created_at timestamp_ntz, "
    "finished_at timestamp_ntz, status_id int, client_id bigint, currency_id bigint, "
    "engine_id bigint, extra string"
)
# CDC metadata columns. In a change record, they are followed by the row's full after-image.
CHANGE = "change_id bigint, op string, changed_at timestamp_ntz"

SCHEMAS = {
    "invoice": INVOICE,
    "invoice_change": f"{CHANGE}, {INVOICE}",
    "withdraw": "id bigint, recipient string",
    "withdraw_engine": PAYOUT_ATTEMPT,
    "withdraw_engine_change": f"{CHANGE}, {PAYOUT_ATTEMPT}",
    "client_list": "id bigint, name string",
    "currency_list": "id bigint, system_name string",
    "engine_list": "id bigint, display_name string",
    "order_type_list": "id bigint, system_name string",
    "payer_list": "payer_id string, note string",
    "payin_archive": (
        "order_id string, amount string, payer_id string, created_at string, status_id string, "
        "engine_id string, finished_at string, currency string, pan string, processing_date string"
    ),
    "load_request": (
        "request_id bigint, granularity string, order_type string, date_start string, "
        "date_end string"
    ),
}

# The fact tables. Each is a snapshot whose subsequent changes are recorded in <name>_change.
ORDER_TABLES = ("invoice", "withdraw_engine")


def parse_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema delimited by a comma and a space."""
    return [column.split()[0] for column in schema.split(", ")]
