"""Split and ranged computations give exactly the results of the plain ones: hot accounts
split by time slice, other arrival-group widths, and checks over an arrival range."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from payrisk.functions.columns import HOUR, MINUTE
from payrisk.operators import rules, sliced
from payrisk.operators.feed import admitted_transactions
from payrisk.sources.tables import Tables
from tests.builders import at, merchants, txn, txns
from tests.helpers import canon

ALL_HOT = dataclasses.replace(rules.DEFAULTS, hot_account_rows=1)


def _both(admitted, ms, params):
    normal = rules.rule_inputs(admitted, ms, rules.DEFAULTS)
    split = rules.rule_inputs(admitted, ms, params,
                              hot=admitted.select("account_id").distinct())
    return normal, split


@pytest.mark.parametrize("span", [10 * MINUTE, HOUR, 24 * HOUR])
def test_split_equals_per_account_windows_on_hand_made_rows(spark, span):
    rows = []
    for k in range(400):
        city = [None, "Mumbai", "Delhi", "Pune"][k % 4 if k % 7 else 0]
        amount = "1000.00" if k % 9 == 0 else f"{(k * 53) % 3000 + 1}.{k % 100:02d}"
        rows.append(txn(f"t{k:04d}", at(k * 3.7 + (k % 5) * 0.001), amount,
                        account=1 + (k % 3 == 0), merchant=[1, 2, 4, 100][k % 4], city=city))
    rows += [txn(f"same{k}", at(100), "50.00") for k in range(4)]
    rows += [txn("gap", at(days=70), "20000.00")]
    admitted = admitted_transactions(txns(spark, rows))
    params = dataclasses.replace(ALL_HOT, slice_span=span)
    normal, split = _both(admitted, merchants(spark), params)
    assert canon(split.collect()) == canon(normal.collect())


def test_split_equals_per_account_windows_on_the_feed(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    admitted = admitted_transactions(t.txns)
    hot = (t.txns.groupBy("account_id").count().orderBy("count", ascending=False).limit(3)
           .select("account_id").checkpoint())
    normal = rules.rule_inputs(admitted, t.merchants, rules.DEFAULTS)
    split = rules.rule_inputs(admitted, t.merchants, ALL_HOT, hot=hot)
    assert canon(split.collect()) == canon(normal.collect())


def test_no_shuffle_brings_a_hot_account_into_one_task(spark):
    admitted = admitted_transactions(txns(spark, [txn(f"t{k}", at(hours=k)) for k in range(50)]))
    rows = (admitted.withColumn("_at_flagged", F.lit(False)).withColumn("_us", F.unix_micros("txn_time"))
            .withColumn("_is_round", F.lit(False)))
    plan = sliced.sliced_features(rows, ALL_HOT)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_cell" in plan
    assert "hashpartitioning(account_id" not in plan


def test_a_hot_account_is_windowed_in_many_tasks_however_small_its_rows_are(spark):
    admitted = admitted_transactions(txns(spark, [txn(f"t{k}", at(hours=k)) for k in range(200)]))
    rows = (admitted.withColumn("_at_flagged", F.lit(False)).withColumn("_us", F.unix_micros("txn_time"))
            .withColumn("_is_round", F.lit(False)))
    found = sliced.sliced_features(rows, ALL_HOT).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in found) == 200


def test_scores_do_not_change_when_accounts_are_hot(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    normal = rules.score_transactions(t.txns, t.merchants)
    split = rules.score_transactions(t.txns, t.merchants, ALL_HOT)
    assert canon(split.collect()) == canon(normal.collect())
