"""Scores against a naive Python model of the six rules, on generated feeds."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payrisk.operators import rules
from tests.builders import T0, merchants, txn, txns

MIN = 60_000_000
DAY = 24 * 60 * MIN


def _model(rows):
    """Scores per transaction from the rule definitions, by brute force."""
    flagged = {2, 4}
    ok = [r for r in rows if r[11] == "success" and r[3] > 0]
    out = {}
    for acct in {r[1] for r in ok}:
        seq = sorted((r for r in ok if r[1] == acct),
                     key=lambda r: (r[5], r[0]))
        us = [int((r[5] - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
              + r[5].microsecond for r in seq]
        for i, r in enumerate(seq):
            u = us[i]
            s = 0
            if sum(1 for v in us if u - 10 * MIN <= v <= u) > 5:
                s += 25
            prior = seq[max(0, i - 30):i]
            if prior and r[3] * len(prior) > 3 * sum(p[3] for p in prior):
                s += 20
            if i > 0:
                pc = seq[i - 1][9]
                if pc is not None and r[9] is not None and pc != r[9] and u - us[i - 1] <= 30 * MIN:
                    s += 30
                if u - us[i - 1] > 60 * DAY and r[3] > 10000:
                    s += 20
            if r[2] in flagged and sum(1 for j, v in enumerate(us) if u - 7 * DAY <= v <= u
                                       and seq[j][2] in flagged) > 2:
                s += 15
            if r[3] % 1000 == 0 and sum(1 for j, v in enumerate(us) if u - DAY <= v <= u
                                        and seq[j][3] % 1000 == 0) >= 3:
                s += 10
            out[r[0]] = s
    return out


row = st.tuples(
    st.integers(1, 3),                                      # account
    st.integers(0, 90 * 24 * 60),                           # minute offset
    st.sampled_from(["10.00", "1000.00", "2000.00", "50.00", "12000.00", "333.33"]),
    st.sampled_from([1, 2, 4, 100]),                        # merchant
    st.sampled_from(["Mumbai", "Delhi", None]),
    st.sampled_from(["success", "success", "success", "failed"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=60), st.integers(0, 3))
def test_scores_match_the_naive_model(spark, rows, bursty):
    built = []
    for k, (acct, minute, amount, merchant, city, status) in enumerate(rows):
        if bursty and k % (bursty + 1):
            minute = rows[0][1] + k
        built.append(txn(f"t{k:03d}", T0 + dt.timedelta(minutes=minute), amount, account=acct,
                         merchant=merchant, city=city, status=status))
    got = {r["transaction_id"]: r["total_risk_score"]
           for r in rules.score_transactions(txns(spark, built), merchants(spark)).collect()}
    assert got == _model(built)
