"""Rule boundaries: thresholds, ties, nulls and frame edges on hand-made rows."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from payrisk.operators import rules
from payrisk.operators.feed import admitted_transactions
from tests.builders import at, ids, merchants, txn, txns


def _scores(spark, rows, flag_rows=None):
    scored = rules.score_transactions(txns(spark, rows), merchants(spark))
    return {r["transaction_id"]: (r["total_risk_score"], r["rules_triggered"])
            for r in scored.collect()}


def test_velocity_fires_on_sixth_row_within_ten_minutes(spark):
    rows = [txn(f"t{k}", at(2 * k)) for k in range(6)]
    assert ids(rules.velocity_abuse(txns(spark, rows))) == ["t5"]


def test_velocity_window_end_is_inclusive_to_the_microsecond(spark):
    rows = [txn(f"t{k}", at(2 * k)) for k in range(5)] + [txn("t5", at(10, micros=1))]
    assert ids(rules.velocity_abuse(txns(spark, rows))) == []


def test_velocity_counts_every_row_at_one_instant(spark):
    rows = [txn(f"t{k}", at(0)) for k in range(6)]
    assert ids(rules.velocity_abuse(txns(spark, rows))) == [f"t{k}" for k in range(6)]


def test_velocity_ignores_failed_rows(spark):
    rows = [txn(f"t{k}", at(2 * k), status="failed" if k == 2 else "success") for k in range(6)]
    assert ids(rules.velocity_abuse(txns(spark, rows))) == []


def test_amount_anomaly_needs_strictly_more_than_three_times(spark):
    same = [txn("a1", at(0), "100.00"), txn("a2", at(1), "300.00")]
    above = [txn("b1", at(0), "100.00", account=2), txn("b2", at(1), "300.01", account=2)]
    assert ids(rules.amount_anomaly(txns(spark, same + above))) == ["b2"]


def test_amount_anomaly_exact_tie_does_not_fire(spark):
    rows = [txn("t1", at(0), "1.00"), txn("t2", at(1), "1.00"), txn("t3", at(2), "2.00"),
            txn("t4", at(3), "4.00")]
    assert ids(rules.amount_anomaly(txns(spark, rows))) == []


def test_amount_anomaly_uses_thirty_rows_and_by_time_uses_thirty_days(spark):
    rows = [txn("big", at(hours=0), "1000000.01")]
    rows += [txn(f"s{k:02d}", at(hours=k + 1), "10.00") for k in range(30)]
    rows += [txn("last", at(hours=31), "31.00")]
    df = txns(spark, rows)
    assert ids(rules.amount_anomaly(df)) == ["last"]
    assert ids(rules.amount_anomaly_by_time(df)) == []


def test_amount_by_time_drops_rows_older_than_thirty_days(spark):
    rows = [txn("t1", at(0), "100.00"), txn("t2", at(days=31), "400.00")]
    df = txns(spark, rows)
    assert ids(rules.amount_anomaly(df)) == ["t2"]
    assert ids(rules.amount_anomaly_by_time(df)) == []


def test_amount_by_time_excludes_rows_at_the_same_instant(spark):
    rows = [txn("t1", at(0), "100.00"), txn("t2", at(0), "1000.00")]
    assert ids(rules.amount_anomaly_by_time(txns(spark, rows))) == []


def test_geography_within_thirty_minutes_only(spark):
    rows = [txn("a1", at(0), city="Mumbai"), txn("a2", at(30), city="Delhi"),
            txn("b1", at(0), city="Mumbai", account=2),
            txn("b2", at(30, micros=1), city="Delhi", account=2)]
    assert ids(rules.geographic_impossibility(txns(spark, rows))) == ["a2"]


def test_geography_standalone_skips_null_cities_but_scoring_does_not(spark):
    rows = [txn("t1", at(0), city="Mumbai"), txn("t2", at(5), city=None),
            txn("t3", at(10), city="Delhi")]
    assert ids(rules.geographic_impossibility(txns(spark, rows))) == ["t3"]
    assert _scores(spark, rows)["t3"] == (0, "")


def test_flagged_merchant_repeat_fires_on_qualifying_rows_only(spark):
    rows = [txn("t1", at(days=0), merchant=2), txn("t2", at(days=1), merchant=4),
            txn("t3", at(days=2), merchant=2), txn("t4", at(days=3), merchant=100)]
    df = txns(spark, rows)
    assert ids(rules.flagged_merchant_repeat(df, merchants(spark))) == ["t3"]
    assert _scores(spark, rows)["t4"] == (0, "")


def test_flagged_merchant_null_flag_means_not_flagged(spark):
    ms = merchants(spark).withColumn("is_flagged", F.when(F.col("merchant_id") == 2, None)
                                     .otherwise(F.col("is_flagged")))
    rows = [txn(f"t{k}", at(days=k), merchant=2) for k in range(4)]
    assert ids(rules.flagged_merchant_repeat(txns(spark, rows), ms)) == []


def test_dormancy_needs_more_than_sixty_days_and_more_than_ten_thousand(spark):
    gap = dt.timedelta(days=60)
    cases = [("a", gap, "10000.01"), ("b", gap + dt.timedelta(microseconds=1), "10000.00"),
             ("c", gap + dt.timedelta(microseconds=1), "10000.01")]
    rows = []
    for n, (name, g, amount) in enumerate(cases):
        rows += [txn(f"{name}1", at(0), "50.00", account=n + 1),
                 txn(f"{name}2", at(0) + g, amount, account=n + 1)]
    assert ids(rules.dormant_account_spike(txns(spark, rows))) == ["c2"]


def test_dormancy_not_ended_by_failed_rows(spark):
    rows = [txn("t1", at(0), "50.00"), txn("f", at(days=30), "50.00", status="failed"),
            txn("t2", at(days=61), "20000.00")]
    assert ids(rules.dormant_account_spike(txns(spark, rows))) == ["t2"]


def test_first_ever_row_scores_zero(spark):
    assert _scores(spark, [txn("t1", at(0), "50000.01")])["t1"] == (0, "")


def test_round_amounts_count_only_multiples_of_one_thousand(spark):
    rows = [txn("t1", at(hours=0), "1000.00"), txn("t2", at(hours=1), "2000.00"),
            txn("t3", at(hours=2), "1000.50"), txn("t4", at(hours=24), "3000.00")]
    assert ids(rules.round_amount_clustering(txns(spark, rows))) == ["t4"]


def test_six_rules_can_reach_one_hundred_and_keep_long_labels(spark):
    rows = [txn(f"t{k}", at(k), "1000.00", merchant=2) for k in range(5)]
    rows.append(txn("t5", at(5), "5000.00", merchant=2, city="Delhi"))
    score, label = _scores(spark, rows)["t5"]
    assert score == 100
    assert label == ("VELOCITY ABUSE, AMOUNT ANOMALY, GEOGRAPHIC IMPOSSIBILITY, "
                     "FLAGGED MERCHANT REPEAT, ROUND AMOUNT CLUSTERING")
    assert len(label) == 106


def test_repeated_delivery_counts_once_and_uses_the_first(spark):
    rows = [txn(f"t{k}", at(2 * k)) for k in range(5)]
    rows.append(txn("t4", at(8), received=at(60)))
    assert ids(rules.velocity_abuse(txns(spark, rows))) == []
    first = admitted_transactions(txns(spark, rows)).where("transaction_id = 't4'").collect()
    assert first[0]["received_at"] == at(8)


def test_status_and_case_are_exact(spark):
    rows = [txn(f"t{k}", at(k), status="SUCCESS" if k == 0 else "success") for k in range(6)]
    assert ids(rules.velocity_abuse(txns(spark, rows))) == []


def test_results_do_not_depend_on_partitioning(spark):
    rows = [txn(f"t{k:03d}", at(k * 1.5), f"{(k * 37) % 5000 + 1}.00", account=k % 7,
                city=["Mumbai", "Delhi", None][k % 3]) for k in range(300)]
    df = txns(spark, rows)
    a = rules.score_transactions(df.repartition(1), merchants(spark)).collect()
    b = rules.score_transactions(df.repartition(13, "transaction_id"), merchants(spark)).collect()
    assert sorted(a) == sorted(b)


def test_rescoring_reads_only_the_history_that_rules_look_back_on(spark, monkeypatch):
    old = [txn(f"o{k:03d}", at(hours=k), "10.00") for k in range(100)]
    later = [txn("later", at(days=90, hours=1), "15000.00"), txn("other", at(days=90), "15000.00", account=2)]
    late = [txn("late", at(days=80), "9000.00", received=at(days=91))]
    feed = txns(spark, old + later + late)
    read = []
    scores = rules.rule_scores_of

    def counted(rows, *args, **kwargs):
        read.append(rows.count())
        return scores(rows, *args, **kwargs)

    monkeypatch.setattr(rules, "rule_scores_of", counted)
    new = feed.where("transaction_id = 'late'")
    for params in (rules.DEFAULTS, dataclasses.replace(rules.DEFAULTS, hot_account_rows=50)):
        got = {r["transaction_id"]: r["total_risk_score"]
               for r in rules.score_changed(feed, new, merchants(spark), 1, params).collect()}
        full = {r["transaction_id"]: r["total_risk_score"] for r in rules.score_transactions(feed, merchants(spark)).collect()}
        assert got == {t: full[t] for t in ("late", "later") if full[t] > 0} and got
    assert read[0] == read[2] == 32
