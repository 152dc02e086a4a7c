"""The six fraud detection rules, their shared window features and scores.

Every rule is a trailing look-back over one account's admitted transactions
in event-time order.  All of them are computed in a single pass: one shuffle
on ``account_id``, one sort, and window frames that Spark evaluates
incrementally.  Range counts use the difference of two running counts
(``[t - d, t]`` = rows up to ``t`` minus rows before ``t - d``), so their cost
does not grow with the number of rows inside the frame; this matters for hot
accounts, where a seven-day frame may hold many thousands of rows.

Order ties: rows at one instant are ordered by ``transaction_id`` for the
row-based features (previous row, previous 30 rows) and are peers (all
included) for the range-based ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import DAY, HOUR, MINUTE, labels_joined, micros
from payrisk.operators.feed import admitted_transactions
from payrisk.operators.sliced import sliced_features, with_row_features

VELOCITY = "VELOCITY ABUSE"
AMOUNT = "AMOUNT ANOMALY"
GEOGRAPHY = "GEOGRAPHIC IMPOSSIBILITY"
MERCHANT = "FLAGGED MERCHANT REPEAT"
DORMANCY = "DORMANT ACCOUNT SPIKE"
ROUND = "ROUND AMOUNT CLUSTERING"

# Rule labels in the order they appear in a joined label, with their weights.
RULE_ORDER = [VELOCITY, AMOUNT, GEOGRAPHY, MERCHANT, DORMANCY, ROUND]
DEFAULT_WEIGHTS = {VELOCITY: 25, AMOUNT: 20, GEOGRAPHY: 30, MERCHANT: 15,
                   DORMANCY: 20, ROUND: 10}
SCORE_COLUMNS = {VELOCITY: "score_velocity", AMOUNT: "score_amount",
                 GEOGRAPHY: "score_geo", MERCHANT: "score_merchant",
                 DORMANCY: "score_dormancy", ROUND: "score_round"}



@dataclass(frozen=True)
class RuleParams:
    """Thresholds of the six rules (times in microseconds)."""

    velocity_window: int = 10 * MINUTE
    velocity_more_than: int = 5
    amount_rows: int = 30
    amount_factor: int = 3
    geo_within: int = 30 * MINUTE
    merchant_window: int = 7 * DAY
    merchant_more_than: int = 2
    dormant_gap: int = 60 * DAY
    dormant_above: float = 10000
    round_unit: int = 1000
    round_window: int = 24 * HOUR
    round_at_least: int = 3
    amount_time_window: int = 30 * DAY
    weights: dict = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    # Accounts with at least this many feed rows are split by time slices of
    # ``slice_span`` across tasks instead of being windowed in one task.
    hot_account_rows: int = 1_000_000
    slice_span: int = HOUR


DEFAULTS = RuleParams()


def _by_time() -> Window:
    return Window.partitionBy("account_id").orderBy("_us")


def trailing_count(cond: Column, width: int, *, include_current: bool = True) -> Column:
    """Rows of the account with ``cond`` true and time in ``[t - width, t]``.

    With ``include_current=False`` the range is ``[t - width, t)``: rows at the
    current instant are left out.  Evaluated as a difference of two running
    counts over a range frame on microseconds.
    """
    w = _by_time()
    end = 0 if include_current else -1
    upto = F.count_if(cond).over(w.rangeBetween(Window.unboundedPreceding, end))
    before = F.count_if(cond).over(w.rangeBetween(Window.unboundedPreceding, -width - 1))
    return upto - F.coalesce(before, F.lit(0))


def trailing_sum(value: Column, width: int, *, include_current: bool = True) -> Column:
    """Sum of ``value`` over the account's rows in ``[t - width, t]`` (or ``[t - width, t)``)."""
    w = _by_time()
    end = 0 if include_current else -1
    upto = F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, end))
    before = F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, -width - 1))
    return F.coalesce(upto, F.lit(0)) - F.coalesce(before, F.lit(0))


def flagged_merchant_ids(merchants: DataFrame) -> DataFrame:
    """Watch-listed merchants (``is_flagged`` true; null counts as not flagged)."""
    return merchants.where(F.col("is_flagged")).select("merchant_id", F.lit(True).alias("_at_flagged"))


def hot_accounts(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame | None:
    """Accounts with at least ``hot_account_rows`` rows in the feed, or None if there are none.

    One aggregate over ``account_id`` with map-side combining, kept in the
    shared checkpoint folder; however many there are, no id is collected.
    """
    found = (txns.where("account_id is not null").groupBy("account_id").count()
             .where(F.col("count") >= params.hot_account_rows).select("account_id").checkpoint())
    return None if found.isEmpty() else found


def _prepared(admitted: DataFrame, merchants: DataFrame | None, p: RuleParams) -> DataFrame:
    rows = admitted.select("transaction_id", "account_id", "merchant_id", "amount",
                           "txn_time", "location_city")
    if merchants is None:
        rows = rows.withColumn("_at_flagged", F.lit(False))
    else:
        # The watch list is a small dimension; Spark broadcasts it when its
        # measured size is under the broadcast threshold and shuffles otherwise.
        rows = (rows.join(flagged_merchant_ids(merchants), "merchant_id", "left")
                .withColumn("_at_flagged", F.coalesce(F.col("_at_flagged"), F.lit(False))))
    return (rows.withColumn("_us", micros("txn_time"))
            .withColumn("_is_round", (F.col("amount") % F.lit(p.round_unit)) == 0))


def rule_inputs(admitted: DataFrame, merchants: DataFrame | None,
                params: RuleParams = DEFAULTS, *, hot: DataFrame | None = None) -> DataFrame:
    """Every window value any rule needs, per admitted transaction.

    Unused columns are pruned by Catalyst, so callers that project a few
    features only pay for those windows.  Without ``merchants`` no row is at a
    watch-listed merchant.  Accounts in ``hot`` are computed slice by slice
    (:mod:`payrisk.operators.sliced`) with identical results.
    """
    rows = _prepared(admitted, merchants, params)
    if hot is None:
        return _account_windows(rows, params)
    # Few accounts can be hot.  Sent to every task, they part the rows where these
    # are; a shuffle by account would bring each hot account into one task.
    normal = rows.join(F.broadcast(hot), "account_id", "left_anti")
    busy = rows.join(F.broadcast(hot), "account_id", "left_semi")
    return (_account_windows(normal, params)
            .unionByName(sliced_features(busy, params, params.slice_span)))


def _account_windows(rows: DataFrame, params: RuleParams) -> DataFrame:
    """Per-account windows: one shuffle on ``account_id`` and one sort."""
    p = params
    # Row-ordered features first: their sort on (account, time, id) also
    # serves the range frames below, which need (account, time) only.
    by_row = with_row_features(rows, "account_id", p.amount_rows)
    return by_row.select(
        "transaction_id", "account_id", "merchant_id", "amount", "txn_time", "location_city",
        "_us", "_at_flagged", "_is_round",
        trailing_count(F.lit(True), p.velocity_window).alias("count_10m"),
        "prior_count", "prior_sum", "prev_city", "prev_time", "_prev_us", "_prev_located",
        F.when(F.col("_at_flagged"),
               trailing_count(F.col("_at_flagged"), p.merchant_window))
        .alias("flagged_merchant_count_7d"),
        F.when(F.col("_is_round"),
               trailing_count(F.col("_is_round"), p.round_window))
        .alias("round_count_24h"),
        trailing_count(F.lit(True), p.amount_time_window, include_current=False)
        .alias("_window_count_30d"),
        trailing_sum(F.col("amount"), p.amount_time_window, include_current=False)
        .alias("_window_sum_30d"),
    )


FEATURE_COLUMNS = ["transaction_id", "account_id", "amount", "txn_time", "location_city",
                   "count_10m", "prior_count", "prior_sum", "prev_city", "prev_time",
                   "flagged_merchant_count_7d", "round_count_24h"]


def risk_features(txns: DataFrame, merchants: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Per admitted transaction, the window features the six scoring rules read."""
    inputs = rule_inputs(admitted_transactions(txns), merchants, params,
                         hot=hot_accounts(txns, params))
    return inputs.select(*FEATURE_COLUMNS)


# --- rule conditions over rule_inputs -------------------------------------------------


def _exceeds_mean(amount: Column, n: Column, total: Column, factor: int) -> Column:
    # amount > factor * total / n, compared exactly by cross-multiplying.
    return (n >= 1) & (amount * n > F.lit(factor) * total)


def rule_conditions(params: RuleParams = DEFAULTS) -> dict[str, Column]:
    """Scoring-form condition of each rule over the columns of ``rule_inputs``."""
    p = params
    gap = F.col("_us") - F.col("_prev_us")
    return {
        VELOCITY: F.col("count_10m") > p.velocity_more_than,
        AMOUNT: _exceeds_mean(F.col("amount"), F.col("prior_count"), F.col("prior_sum"),
                              p.amount_factor),
        GEOGRAPHY: (F.col("prev_city").isNotNull() & F.col("location_city").isNotNull()
                    & (F.col("location_city") != F.col("prev_city"))
                    & (gap <= p.geo_within)),
        MERCHANT: F.col("flagged_merchant_count_7d") > p.merchant_more_than,
        DORMANCY: (F.col("_prev_us").isNotNull() & (gap > p.dormant_gap)
                   & (F.col("amount") > F.lit(p.dormant_above))),
        ROUND: F.col("round_count_24h") >= p.round_at_least,
    }


def standalone_conditions(params: RuleParams = DEFAULTS) -> dict[str, Column]:
    """Standalone form: as scoring, except geography skips rows without a city."""
    conds = rule_conditions(params)
    prev = F.col("_prev_located")
    conds[GEOGRAPHY] = (F.col("location_city").isNotNull() & prev.isNotNull()
                        & (F.col("location_city") != prev["city"])
                        & (F.col("_us") - prev["us"] <= params.geo_within))
    return conds


def amount_by_time_condition(params: RuleParams = DEFAULTS) -> Column:
    """On-arrival amount rule: above factor × the mean over ``[t - 30 d, t)``."""
    return _exceeds_mean(F.col("amount"), F.col("_window_count_30d"),
                         F.col("_window_sum_30d"), params.amount_factor)


def _hits(inputs: DataFrame, cond: Column, label: str) -> DataFrame:
    return inputs.where(F.coalesce(cond, F.lit(False))).select(
        "transaction_id", "account_id", "amount", "txn_time",
        F.lit(label).alias("rule_triggered"))


def _standalone(txns: DataFrame, merchants: DataFrame | None, label: str,
                params: RuleParams) -> DataFrame:
    admitted = admitted_transactions(txns)
    return _hits(rule_inputs(admitted, merchants, params, hot=hot_accounts(txns, params)),
                 standalone_conditions(params)[label], label)


def velocity_abuse(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """More than five of the account's transactions in the trailing ten minutes."""
    return _standalone(txns, None, VELOCITY, params)


def amount_anomaly(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Amount above three times the mean of the account's previous 30 transactions."""
    return _standalone(txns, None, AMOUNT, params)


def geographic_impossibility(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """City differs from the previous located transaction at most 30 minutes earlier."""
    return _standalone(txns, None, GEOGRAPHY, params)


def flagged_merchant_repeat(txns: DataFrame, merchants: DataFrame,
                            params: RuleParams = DEFAULTS) -> DataFrame:
    """At a watch-listed merchant, with more than two such transactions in seven days."""
    return _standalone(txns, merchants, MERCHANT, params)


def dormant_account_spike(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Above 10,000 after more than 60 days without a successful transaction."""
    return _standalone(txns, None, DORMANCY, params)


def round_amount_clustering(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """A multiple of 1,000 with at least three such amounts in the trailing 24 hours."""
    return _standalone(txns, None, ROUND, params)


def amount_anomaly_by_time(txns: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Amount above three times the mean over the preceding 30 days (same instant excluded)."""
    inputs = rule_inputs(admitted_transactions(txns), None, params,
                         hot=hot_accounts(txns, params))
    return _hits(inputs, amount_by_time_condition(params), AMOUNT)


def all_rule_hits(txns: DataFrame, merchants: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Every standalone rule hit, one row per transaction and rule, from one window pass."""
    inputs = rule_inputs(admitted_transactions(txns), merchants, params,
                         hot=hot_accounts(txns, params))
    conds = standalone_conditions(params)
    labels = F.array_compact(F.array(*[F.when(conds[r], F.lit(r)) for r in RULE_ORDER]))
    return (inputs.select("transaction_id", "account_id", "amount", "txn_time",
                          F.explode(labels).alias("rule_triggered")))


# --- scores -----------------------------------------------------------------------------


def _scored_inputs(inputs: DataFrame, params: RuleParams) -> DataFrame:
    conds = rule_conditions(params)
    w = params.weights
    return inputs.select(
        "*",
        *[F.when(F.coalesce(conds[r], F.lit(False)), F.lit(int(w[r]))).otherwise(F.lit(0))
          .cast(T.IntegerType()).alias(SCORE_COLUMNS[r]) for r in RULE_ORDER])


def rule_scores_of(admitted: DataFrame, merchants: DataFrame,
                   params: RuleParams = DEFAULTS, *, hot: DataFrame | None = None) -> DataFrame:
    """Six per-rule scores of already admitted rows (weight or 0; null gives 0)."""
    return _scored_inputs(rule_inputs(admitted, merchants, params, hot=hot), params)


def rule_scores(txns: DataFrame, merchants: DataFrame, params: RuleParams = DEFAULTS) -> DataFrame:
    """Six per-rule scores of every admitted transaction of the feed."""
    scored = rule_scores_of(admitted_transactions(txns), merchants, params,
                            hot=hot_accounts(txns, params))
    return scored.select("transaction_id", *[SCORE_COLUMNS[r] for r in RULE_ORDER])


def total_and_labels(scored: DataFrame) -> DataFrame:
    """Add ``total_risk_score`` and the ordered ``rules_triggered`` label list."""
    total = sum((F.col(SCORE_COLUMNS[r]) for r in RULE_ORDER), F.lit(0)).cast("int")
    label = labels_joined([(F.col(SCORE_COLUMNS[r]) > 0, r) for r in RULE_ORDER])
    return scored.withColumn("total_risk_score", total).withColumn("rules_triggered", label)


def score_admitted(admitted: DataFrame, merchants: DataFrame,
                   params: RuleParams = DEFAULTS, *, hot: DataFrame | None = None) -> DataFrame:
    """``(transaction_id, account_id, total_risk_score, rules_triggered)`` of admitted rows."""
    return (total_and_labels(rule_scores_of(admitted, merchants, params, hot=hot))
            .select("transaction_id", "account_id", "total_risk_score", "rules_triggered"))


def _joined_by_account(rows: DataFrame, facts: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Rows with the facts of their account; rows of hot accounts stay where they are."""
    facts = facts.withColumnRenamed("account_id", "_account")
    same = F.col("account_id").eqNullSafe(F.col("_account"))
    if hot is None:
        return rows.join(facts, same).drop("_account")
    hot_facts = facts.join(F.broadcast(hot), F.col("_account") == F.col("account_id"), "left_semi")
    return (rows.join(F.broadcast(hot), "account_id", "left_anti").select(*rows.columns).join(facts, same)
            .unionByName(rows.join(F.broadcast(hot_facts), same)).drop("_account"))


def score_changed(admitted: DataFrame, new: DataFrame, merchants: DataFrame, threshold: int,
                  params: RuleParams = DEFAULTS) -> DataFrame:
    """Admitted rows at ``threshold`` or more among those whose score the rows ``new`` may have changed.

    ``new`` is part of ``admitted``.  A row changes the scores of its account from
    its own time on.  These are computed with only as much history as the rules
    look back on: their longest time window, and the last rows before it.
    """
    hot = hot_accounts(admitted, params)
    since = new.groupBy("account_id").agg(F.min("txn_time").alias("_since")).checkpoint()
    rows = _joined_by_account(admitted, since, hot)
    window = max(params.velocity_window, params.merchant_window, params.round_window)
    in_window = micros("txn_time") >= micros("_since") - F.lit(window)
    backwards = Window.partitionBy("account_id").orderBy(F.col("txn_time").desc(), F.col("transaction_id").desc())
    last = (rows.where(~in_window).withColumn("_back", F.row_number().over(backwards))
            .where(F.col("_back") <= params.amount_rows).drop("_back"))
    read = rows.where(in_window).unionByName(last).drop("_since")
    scored = total_and_labels(rule_scores_of(read, merchants, params, hot=hot))
    risky = scored.where(F.col("total_risk_score") >= threshold)
    return (_joined_by_account(risky, since, hot).where(F.col("txn_time") >= F.col("_since"))
            .select("transaction_id", "account_id", "total_risk_score", "rules_triggered"))


def score_transactions(txns: DataFrame, merchants: DataFrame,
                       params: RuleParams = DEFAULTS) -> DataFrame:
    """Total risk score and ordered rule labels of every admitted transaction."""
    return score_admitted(admitted_transactions(txns), merchants, params,
                          hot=hot_accounts(txns, params))


def threshold_sensitivity(scored: DataFrame, flags: DataFrame, *, step: int = 5,
                          top: int = 120) -> DataFrame:
    """Transactions at or above each candidate threshold, and how many have no alert.

    Scores are first counted per distinct (score, has alert) pair, a table of
    at most a few hundred rows, and only then spread over the thresholds they
    reach.
    """
    flagged_ids = flags.select("transaction_id").distinct().withColumn("_flagged", F.lit(True))
    per_score = (scored.join(flagged_ids, "transaction_id", "left")
                 .groupBy("total_risk_score", F.col("_flagged").isNotNull().alias("flagged"))
                 .agg(F.count(F.lit(1)).alias("n")))
    reach = F.least(F.col("total_risk_score"), F.lit(top))
    spread = (per_score.where(F.col("total_risk_score") >= step)
              .select(F.explode(F.sequence(F.lit(step), reach - (reach % step), F.lit(step)))
                      .alias("threshold"), "flagged", "n")
              .groupBy("threshold")
              .agg(F.sum("n").alias("transactions"),
                   F.sum(F.when(~F.col("flagged"), F.col("n")).otherwise(0)).alias("unflagged")))
    spark = scored.sparkSession
    thresholds = spark.range(step, top + 1, step).select(F.col("id").cast("int").alias("threshold"))
    return (thresholds.join(spread, "threshold", "left")
            .select("threshold",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("unflagged", F.lit(0)).cast("long").alias("unflagged")))


def rule_hit_daily_counts(txns: DataFrame, merchants: DataFrame,
                          params: RuleParams = DEFAULTS) -> DataFrame:
    """Hits per UTC day of ``txn_time`` and scoring rule."""
    scored = rule_scores_of(admitted_transactions(txns), merchants, params,
                            hot=hot_accounts(txns, params))
    labels = F.array_compact(F.array(*[F.when(F.col(SCORE_COLUMNS[r]) > 0, F.lit(r))
                                       for r in RULE_ORDER]))
    return (scored.select(F.to_date("txn_time").alias("day"),
                          F.explode(labels).alias("rule_triggered"))
            .groupBy("day", "rule_triggered").agg(F.count(F.lit(1)).alias("hits")))
