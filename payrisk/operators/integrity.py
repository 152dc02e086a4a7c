"""Table rules as set-based checks: required values, allowed values, ranges,
lengths, formats, uniqueness and references.

Parquet tables enforce none of these, so each check is a job that returns its
violations as rows ``(table_name, record_key, column_name, violation)``,
``record_key`` being the row's first column as text.  Each table is scanned
once per check: all of a row's violations come from one ``explode``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import IP_PATTERN, UUID_PATTERN
from payrisk.sources.schema import PRIMARY_KEYS

# Required columns per table.
NOT_NULL = {
    "customers": ["customer_id", "full_name", "email"],
    "accounts": ["account_id", "customer_id", "account_type", "balance"],
    "merchants": ["merchant_id", "merchant_name", "category"],
    "txns": ["transaction_id", "account_id", "amount", "txn_time", "txn_type", "status"],
    "fraud_flags": ["flag_id", "transaction_id", "rule_triggered", "risk_score"],
}

# Allowed values, compared as exact text.
ENUMS = {
    "accounts": {"account_type": ["savings", "current", "wallet"]},
    "merchants": {"category": ["food", "electronics", "gambling", "travel", "utility"]},
    "txns": {"txn_type": ["debit", "credit", "reversal"],
             "status": ["success", "failed", "pending", "reversed"]},
}

# Maximum lengths in characters.
LENGTHS = {
    "customers": {"full_name": 255, "email": 255, "phone": 50},
    "accounts": {"currency": 3},
    "merchants": {"merchant_name": 255, "city": 100, "country": 100},
    "txns": {"currency": 3, "location_city": 100, "location_country": 100, "device_id": 100},
}

# Lower-case UUID text columns and IP address columns.
UUID_COLUMNS = {"customers": ["customer_id"], "accounts": ["customer_id"],
                "txns": ["transaction_id"], "fraud_flags": ["transaction_id"]}
IP_COLUMNS = {"txns": ["ip_address"]}


def _ranges(table: str) -> dict[str, Column]:
    return {
        "accounts": {"balance": F.col("balance") < 0},
        "txns": {"amount": F.col("amount") <= 0},
        "fraud_flags": {"risk_score": (F.col("risk_score") < 0) | (F.col("risk_score") > 100)},
    }.get(table, {})


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """``(column, kind, violated)`` for every row rule of ``table``; nulls pass all but not_null."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [(c, "enum", ~F.col(c).isin(*vals)) for c, vals in ENUMS.get(table, {}).items()]
    rules += [(c, "range", cond) for c, cond in _ranges(table).items()]
    rules += [(c, "length", F.length(c) > n) for c, n in LENGTHS.get(table, {}).items()]
    rules += [(c, "format", ~F.col(c).rlike(UUID_PATTERN)) for c in UUID_COLUMNS.get(table, [])]
    rules += [(c, "format", ~F.col(c).rlike(IP_PATTERN)) for c in IP_COLUMNS.get(table, [])]
    return rules


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """Row-rule violations of one table, one row per distinct violation."""
    key = PRIMARY_KEYS[table]
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(bad, F.lit(False)),
               F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("violation")))
        for col, kind, bad in row_rules(table)]))
    return (df.select(F.col(key).cast("string").alias("record_key"), F.explode(hits).alias("v"))
            .select(F.lit(table).alias("table_name"), "record_key", "v.column_name",
                    "v.violation")
            .distinct())


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row-rule violations of every given table."""
    parts = [row_violations(df, name) for name, df in tables.items() if name in NOT_NULL]
    return reduce(DataFrame.unionByName, parts)


UNIQUE_COLUMNS = [("customers", "customer_id"), ("customers", "email"),
                  ("accounts", "account_id"), ("merchants", "merchant_id"),
                  ("txns", "transaction_id"), ("fraud_flags", "flag_id")]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row of a column that must be unique (nulls ignored)."""
    parts = []
    for table, col in UNIQUE_COLUMNS:
        if table not in tables:
            continue
        parts.append(tables[table].where(F.col(col).isNotNull())
                     .groupBy(F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


REFERENCES = [("accounts", "customer_id", "customers", "customer_id"),
              ("txns", "account_id", "accounts", "account_id"),
              ("txns", "merchant_id", "merchants", "merchant_id"),
              ("fraud_flags", "transaction_id", "txns", "transaction_id")]


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent row.

    The distinct child keys are checked first (a hot key collapses to one
    row map-side), then the child is reduced to the missing keys.
    """
    keys = child.where(F.col(column).isNotNull()).select(column).distinct()
    missing = keys.join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")
    key = PRIMARY_KEYS[child_table]
    return (child.join(missing, column, "left_semi")
            .select(F.lit(child_table).alias("table_name"),
                    F.col(key).cast("string").alias("record_key"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("missing_value"))
            .distinct())


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key names no parent row; null keys pass."""
    parts = [orphans(tables[c], c, col, tables[p], pcol)
             for c, col, p, pcol in REFERENCES if c in tables and p in tables]
    return reduce(DataFrame.unionByName, parts)


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, uniqueness and reference violations as ``(table, key, column, violation)`` rows.

    A repeated value is one ``unique`` violation (its key is the value); an
    orphan row is one ``reference`` violation.
    """
    rows = check_rows(tables)
    uniq = check_unique(tables).select("table_name", F.col("value").alias("record_key"),
                                       "column_name", F.lit("unique").alias("violation"))
    refs = check_references(tables).select("table_name", "record_key", "column_name",
                                           F.lit("reference").alias("violation"))
    return rows.unionByName(uniq).unionByName(refs)


def violation_summary(violations: DataFrame) -> DataFrame:
    """Count of violations per table, column and kind."""
    return (violations.groupBy("table_name", "column_name", "violation")
            .agg(F.count(F.lit(1)).alias("violations")))
