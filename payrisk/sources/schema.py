"""Declared schemas of the risk store's tables.

Money is ``decimal(15,2)``, times are UTC instants in microseconds and keys
are strings (UUIDs) or longs.  Every reader applies these schemas so no type
is ever inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", _S), ("full_name", _S), ("email", _S), ("phone", _S),
    ("date_of_birth", _D), ("kyc_verified", _B), ("created_at", _TS),
)

ACCOUNTS = _struct(
    ("account_id", _L), ("customer_id", _S), ("account_type", _S),
    ("balance", MONEY), ("currency", _S), ("is_active", _B), ("opened_at", _TS),
)

MERCHANTS = _struct(
    ("merchant_id", _L), ("merchant_name", _S), ("category", _S),
    ("city", _S), ("country", _S), ("is_flagged", _B),
)

TXNS = _struct(
    ("transaction_id", _S), ("account_id", _L), ("merchant_id", _L),
    ("amount", MONEY), ("currency", _S), ("txn_time", _TS), ("txn_type", _S),
    ("device_id", _S), ("ip_address", _S), ("location_city", _S),
    ("location_country", _S), ("status", _S), ("received_at", _TS),
)

FRAUD_FLAGS = _struct(
    ("flag_id", _L), ("transaction_id", _S), ("rule_triggered", _S),
    ("risk_score", _I), ("flagged_at", _TS), ("reviewed", _B),
    ("reviewer_notes", _S),
)

ACCOUNT_UPDATES = _struct(
    ("update_id", _L), ("account_id", _L), ("customer_id", _S),
    ("account_type", _S), ("balance", MONEY), ("currency", _S),
    ("is_active", _B), ("opened_at", _TS), ("changed_at", _TS),
    ("changed_by", _S),
)

FLAG_REVIEWS = _struct(
    ("review_id", _L), ("flag_id", _L), ("reviewed", _B),
    ("reviewer_notes", _S), ("reviewer", _S), ("decided_at", _TS),
)

AUDIT_LOG = _struct(
    ("update_id", _L), ("table_name", _S), ("operation", _S),
    ("record_id", _S), ("changed_at", _TS), ("changed_by", _S),
    ("old_data", _S), ("new_data", _S),
)

SCAN_LOG = _struct(
    ("scan_id", _L), ("scan_start", _TS), ("scan_end", _TS),
    ("rows_inserted", _I), ("status", _S), ("error_message", _S),
)

VIOLATIONS = _struct(
    ("table_name", _S), ("record_key", _S), ("column_name", _S),
    ("violation", _S),
)

MONTHLY_SUMMARY = _struct(
    ("month", _TS), ("merchant_category", _S), ("total_flags", _L),
    ("total_flagged_amount", T.DecimalType(25, 2)), ("average_risk_score", T.DecimalType(16, 2)),
)

ARRIVAL_ALERTS = _struct(("flag_id", _L), ("transaction_id", _S), ("rule_triggered", _S), ("risk_score", _I))

RECHECKED_ARRIVALS = _struct(("transaction_id", _S), ("rule_triggered", _S), ("risk_score", _I), ("already_alerted", _B))

SCORED = _struct(("transaction_id", _S), ("account_id", _L), ("total_risk_score", _I), ("rules_triggered", _S))

BLOCKERS = _struct(("customer_id", _S), ("account_id", _L))

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "merchants": MERCHANTS,
    "txns": TXNS,
    "fraud_flags": FRAUD_FLAGS,
    "account_updates": ACCOUNT_UPDATES,
    "flag_reviews": FLAG_REVIEWS,
    "audit_log": AUDIT_LOG,
    "scan_log": SCAN_LOG,
    # Tables the jobs write besides the seven above.
    "arrival_alerts": ARRIVAL_ALERTS,
    "rechecked_arrivals": RECHECKED_ARRIVALS,
    "admitted_txns": TXNS,
    "risky_txns": SCORED,
    "txns_quarantine": VIOLATIONS,
    "violation_report": VIOLATIONS,
    "append_problems": VIOLATIONS,
    "fraud_summary": MONTHLY_SUMMARY,
    "delete_blockers": BLOCKERS,
}

# First column of each table: the primary key used as ``record_key`` in reports.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "accounts": "account_id",
    "merchants": "merchant_id",
    "txns": "transaction_id",
    "fraud_flags": "flag_id",
    "account_updates": "update_id",
    "flag_reviews": "review_id",
    "audit_log": "update_id",
    "scan_log": "scan_id",
}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()
