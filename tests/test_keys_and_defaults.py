"""Surrogate keys and defaults."""

import datetime as dt
import ipaddress
import random
import re

from pyspark.sql import functions as F

from payrisk.functions.columns import IP_PATTERN, UUID_PATTERN
from payrisk.operators.keys import apply_defaults, assign_keys, sequence_numbers
from tests.builders import flags, txn, txns, at

AS_OF = dt.datetime(2026, 6, 1)


def test_sequence_numbers_are_dense_unique_and_repeatable(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("v"))
    a = sequence_numbers(df, "n")
    got = sorted(r["n"] for r in a.collect())
    assert got == list(range(1, 5001))
    b = sequence_numbers(df.repartition(7), "n")
    assert sorted(a.collect()) == sorted(b.collect())


def test_integer_keys_continue_above_the_largest(spark):
    existing = flags(spark, [(10, "a", "X", 40, None, False, None),
                             (3, "b", "X", 40, None, False, None)])
    new = existing.drop("flag_id").unionByName(existing.drop("flag_id"))
    keyed = assign_keys(new, "fraud_flags", existing).collect()
    keys = [r["flag_id"] for r in keyed]
    assert len(set(keys)) == 4 and min(keys) > 10


def test_uuid_keys_are_lower_case_and_new(spark):
    existing = txns(spark, [txn("00000000-0000-0000-0000-000000000001", at(0))])
    keyed = assign_keys(existing.drop("transaction_id"), "txns", existing)
    rows = keyed.collect()
    assert keyed.where(~F.col("transaction_id").rlike(UUID_PATTERN)).count() == 0
    assert rows[0]["transaction_id"] != "00000000-0000-0000-0000-000000000001"


def test_defaults_fill_only_omitted_columns(spark):
    df = txns(spark, [txn("t1", at(0), city=None)]).drop("currency", "txn_time")
    out = apply_defaults(df, "txns", AS_OF).collect()[0]
    assert out["currency"] == "INR" and out["txn_time"] == AS_OF
    assert out["location_city"] is None
    explicit = txns(spark, [txn("t2", at(0))]).withColumn("currency", F.lit(None).cast("string"))
    assert apply_defaults(explicit, "txns", AS_OF).collect()[0]["currency"] is None


def test_keys_of_repeated_calls_differ(spark):
    rows = txns(spark, [txn(f"t{k}", at(k)) for k in range(5)])
    first = assign_keys(rows, "txns", rows).checkpoint()
    assert assign_keys(rows, "txns", first).join(first, "transaction_id").count() == 0


def test_addresses_and_ids_are_told_from_near_misses():
    address, key = (re.compile(p.replace(r"\z", r"\Z")) for p in (IP_PATTERN, UUID_PATTERN))
    pick = random.Random(1)
    for _ in range(20_000):
        text = ":".join(pick.choice(["1", "ab", "", "ffff"]) for _ in range(pick.randint(0, 9)))
        text += pick.choice(["", "", ":"]) + pick.choice(["", "", "1.2.3.4", "256.1.1.1"])
        try:
            valid = bool(ipaddress.ip_address(text))
        except ValueError:
            valid = False
        assert bool(address.match(text)) == valid, text
    known = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    assert key.match(known) and not key.match(known + "\n")


def test_audit_rows_get_the_time_and_user_of_the_job(spark):
    when = dt.datetime(2026, 1, 2)
    row = apply_defaults(spark.range(1).select(F.col("id").alias("update_id")), "audit_log", when, user="ana").first()
    assert (row["changed_at"], row["changed_by"]) == (when, "ana")
