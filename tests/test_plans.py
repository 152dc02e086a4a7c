"""Physical plan shape: shuffles, pushdown, pruning, no Python in batch plans."""

import datetime as dt

from payrisk.operators import lookups, rules
from payrisk.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return [line.strip() for line in plan.splitlines()
            if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line
            or "Exchange SinglePartition" in line]


def test_all_rule_windows_share_one_shuffle_on_account(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(rules.score_transactions(t.txns, t.merchants))
    ex = _exchanges(plan)
    assert len(ex) == 2, ex
    assert any("hashpartitioning(transaction_id" in e for e in ex)
    assert any("hashpartitioning(account_id" in e for e in ex)
    assert "BroadcastExchange" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_rule_windows_need_one_sort(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(rules.risk_features(t.txns, t.merchants))
    sorts = [line for line in plan.splitlines() if "Sort [account_id" in line]
    assert len(sorts) == 1, sorts


def test_scan_reads_only_needed_columns_and_pushes_the_watch_list_filter(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(rules.score_transactions(t.txns, t.merchants))
    assert "device_id" not in plan and "ip_address" not in plan
    assert "EqualTo(is_flagged,true)" in plan


def test_time_and_account_lookups_push_predicates_into_the_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    start, end = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    plan = _plan(lookups.account_history(t.txns, 1, start, end))
    assert "EqualTo(account_id,1)" in plan
    assert "GreaterThanOrEqual(txn_time" in plan and "LessThan(txn_time" in plan
