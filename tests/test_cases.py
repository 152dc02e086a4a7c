"""Alert cases on small made-up rows."""

from payrisk.plans import store_jobs
from payrisk.sources.store import Store
from tests.builders import at, flags, txn, txns


def _flag(number, transaction, score=50, reviewed=False, rules="b, a"):
    return (number, transaction, rules, score, at(0), reviewed, None)


def test_cases_end_after_a_longer_gap_and_hold_each_alert_once(spark):
    store = Store.fresh(spark, "cases")
    store.append("txns", txns(spark, [
        txn("a", at(0), "1.00"), txn("b", at(hours=24), "2.00"), txn("c", at(hours=48, micros=1), "4.00"),
        txn("unflagged", at(hours=30)), txn("other", at(hours=1), "8.00", account=2), txn("failed", at(hours=2), status="failed"),
        txn("b", at(days=9), "9.00", received=at(days=9)), txn("no time", None, "16.00", received=at(0)),
        txn("no account", at(0), account=None)]))
    store.append("fraud_flags", flags(spark, [
        _flag(1, "a"), _flag(2, "b", 70, True, "c, a"), _flag(3, "b", 10, None, None), _flag(4, "c", rules=""),
        _flag(5, "other"), _flag(6, "failed"), _flag(7, "no such"), _flag(8, "no time"), _flag(9, "no account")]))
    found = {(r.account_id, r.first_time): (r.last_time, r.transactions, r.alerts, r.open_alerts, r.highest_score,
                                            str(r.total_amount), r.rules)
             for r in store_jobs.group_alerts_into_cases(store).collect()}
    assert found == {
        (1, at(0)): (at(hours=24), 3, 4, 2, 70, "13.00", "a, b, c"),
        (1, at(hours=48, micros=1)): (at(hours=48, micros=1), 1, 1, 1, 50, "4.00", ""),
        (1, None): (None, 1, 1, 1, 50, "16.00", "a, b"),
        (2, at(hours=1)): (at(hours=1), 1, 1, 1, 50, "8.00", "a, b"),
        (None, at(0)): (at(0), 1, 1, 1, 50, "10.00", "a, b")}
    members = {r.flag_id: r.first_time for r in store.read("alert_case_members").collect()}
    assert members == {1: at(0), 2: at(0), 3: at(0), 4: at(hours=48, micros=1), 5: at(hours=1), 6: at(0), 8: None, 9: at(0)}


def test_no_alerts_give_no_cases(spark):
    store = Store.fresh(spark, "cases")
    store.append("txns", txns(spark, [txn("a", at(0))]))
    store.append("fraud_flags", flags(spark, []))
    assert store_jobs.group_alerts_into_cases(store).isEmpty()
