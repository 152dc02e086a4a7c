"""Surrogate keys and column defaults for incoming rows.

Keys are assigned without a global sort: rows are spread over hash buckets of
a stable row fingerprint, numbered inside each bucket, and offset by the
sizes of the buckets before them.  The numbering is a pure function of the
rows, so a recomputed task after an executor loss gets the same keys.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.sources.schema import PRIMARY_KEYS, SCHEMAS

KEY_BUCKETS = 1024

UUID_KEYS = {"customers", "txns"}

# Column defaults applied when a column is omitted from incoming rows.
DEFAULTS = {
    "customers": {"kyc_verified": "false", "created_at": "as_of"},
    "accounts": {"balance": "0.00", "currency": "INR", "is_active": "true", "opened_at": "as_of"},
    "merchants": {"is_flagged": "false"},
    "txns": {"currency": "INR", "txn_time": "as_of"},
    "fraud_flags": {"flagged_at": "as_of", "reviewed": "false"},
    "audit_log": {"changed_at": "as_of"},
}


def _default_value(table: str, column: str, value: str, as_of) -> Column:
    dtype = SCHEMAS[table][column].dataType
    if value == "as_of":
        return F.lit(as_of).cast(dtype) if not isinstance(as_of, Column) else as_of.cast(dtype)
    return F.lit(value).cast(dtype)


def apply_defaults(df: DataFrame, table: str, as_of: dt.datetime | Column,
                   user: str | None = None) -> DataFrame:
    """Add each omitted column with its default (or null), in the table's column order.

    Only columns missing from ``df`` are filled; a supplied column keeps its
    values, nulls included.
    """
    present = set(df.columns)
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in present:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in DEFAULTS.get(table, {}):
            out.append(_default_value(table, f.name, DEFAULTS[table][f.name], as_of).alias(f.name))
        elif f.name == "changed_by" and user is not None:
            out.append(F.lit(user).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def _fingerprint(df: DataFrame, exclude: str) -> Column:
    cols = [F.col(c) for c in df.columns if c != exclude]
    return F.xxhash64(*cols) if cols else F.lit(0)


def sequence_numbers(df: DataFrame, name: str = "_seq", buckets: int = KEY_BUCKETS,
                     exclude: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... n over all rows, deterministic and without one big partition.

    Identical rows share a bucket and are numbered apart by ``row_number``;
    the order among them does not matter since they are identical.
    """
    fp = _fingerprint(df, exclude or name)
    cols = [c for c in df.columns if c != (exclude or name)]
    keyed = df.withColumn("_bucket", F.pmod(fp, F.lit(buckets))).withColumn("_fp", fp)
    in_bucket = Window.partitionBy("_bucket").orderBy("_fp", *cols)
    numbered = keyed.withColumn("_rn", F.row_number().over(in_bucket))
    sizes = keyed.groupBy("_bucket").count()
    # At most `buckets` rows: one per non-empty bucket.
    offsets = sizes.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_fp", "_rn", "_offset"))


def max_key(existing: DataFrame, key: str) -> int:
    """Largest key in use (0 for an empty table); one aggregate, one value."""
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    return int(top) if top is not None else 0


def uuid_from_number(n: Column, salt: Column | str) -> Column:
    """A lower-case 8-4-4-4-12 id derived from a sequence number and a salt."""
    h = F.md5(F.concat_ws(":", F.lit(salt) if isinstance(salt, str) else salt, n.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_keys(df: DataFrame, table: str, existing: DataFrame, *,
                salt: str | None = None) -> DataFrame:
    """Give every row of ``df`` a new primary key that no ``existing`` row uses.

    Integer keys continue above the largest existing key (gaps allowed); UUID
    keys are derived from ``salt``, by default a new one for each call, and
    checked against the existing ones.
    """
    key = PRIMARY_KEYS[table]
    body = df.drop(key) if key in df.columns else df
    if table in UUID_KEYS:
        salt = uuid.uuid4().hex if salt is None else salt
        numbered = sequence_numbers(body, "_seq")
        keyed = numbered.withColumn(key, uuid_from_number(F.col("_seq"), salt)).drop("_seq")
        clash = keyed.join(existing.select(key), key, "left_semi")
        if clash.limit(1).count():
            raise ValueError(f"generated {key} collides with an existing key; use another salt")
    else:
        base = max_key(existing, key)
        keyed = (sequence_numbers(body, "_seq")
                 .withColumn(key, (F.col("_seq") + F.lit(base)).cast("long")).drop("_seq"))
    return keyed.select(*[c for c in SCHEMAS[table].fieldNames() if c in keyed.columns])
