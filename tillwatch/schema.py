"""Schemas of transaction files and tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Fields = Mapping[str, str]

EVENT_TIME = "trans_date_trans_time"

# The 23 fields of a source file, in file order.
SOURCE_FIELDS: Fields = {
    "id": "bigint",
    EVENT_TIME: "timestamp_ntz",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "occupation": "string",
    "dob": "date",
    "trans_num": "string",
    "unix_time": "int",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}

# Source columns that have no predictive value or are unavailable at authorisation time.
UNUSED_COLUMNS = ("id", "street", "city_pop", "unix_time")

CLEAN_FIELDS: Fields = {
    name: dtype for name, dtype in SOURCE_FIELDS.items() if name not in UNUSED_COLUMNS
}

EXPORT_FIELDS: Fields = {**CLEAN_FIELDS, "transaction_hour": "int", "age": "int"}

# The last three fields are inconsistent across producers, so readers recompute them.
FEED_FIELDS: Fields = {
    **CLEAN_FIELDS,
    "transaction_hour": "int",
    "transaction_minute": "int",
    "age": "int",
}

# A typed feed record, with its arrival sequence number and batch number.
RECEIVED_FIELDS: Fields = {"arrival_no": "bigint", "batch_no": "int", **CLEAN_FIELDS}

# One line of a raw file. Line 1 is the header.
LINE_FIELDS: Fields = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

# The fields shown to analysts for a flagged transaction.
ALERT_FIELDS: Fields = {
    **{
        name: CLEAN_FIELDS[name]
        for name in ("trans_num", EVENT_TIME, "first", "last", "merchant", "amt")
    },
    "probability": "double",
}

# A score log record. A later score for the same transaction has a higher ``score_id``.
SCORE_FIELDS: Fields = {
    "score_id": "bigint",
    "model": "string",
    **ALERT_FIELDS,
    "category": "string",
    "is_fraud": "int",
}

# String columns used as categorical features.
TEXT_FEATURES = ("merchant", "category", "gender", "city", "state", "zip", "occupation")


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
