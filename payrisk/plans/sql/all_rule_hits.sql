-- Every standalone rule hit, one row per transaction and rule.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
), marked AS (
  SELECT ok.*, coalesce(m.is_flagged, false) AS at_flagged, (ok.amount % 1000 = 0) AS is_round
  FROM ok LEFT JOIN merchants m ON ok.merchant_id = m.merchant_id
), features AS (
  SELECT transaction_id, account_id, amount, txn_time, location_city, us,
    count(*) OVER (PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS count_10m,
    CAST(count(*) OVER prior AS INTEGER) AS prior_count,
    sum(amount) OVER prior AS prior_sum,
    lag(location_city) OVER seq AS prev_city,
    lag(txn_time) OVER seq AS prev_time,
    lag(us) OVER seq AS prev_us,
    CASE WHEN at_flagged THEN CAST(sum(CASE WHEN at_flagged THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS BIGINT) END AS flagged_merchant_count_7d,
    CASE WHEN is_round THEN CAST(sum(CASE WHEN is_round THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS BIGINT) END AS round_count_24h
  FROM marked
  WINDOW seq AS (PARTITION BY account_id ORDER BY us, transaction_id),
         prior AS (PARTITION BY account_id ORDER BY us, transaction_id
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), located AS (
  SELECT transaction_id, location_city,
    lag(location_city) OVER w AS pc, lag(us) OVER w AS pu
  FROM ok WHERE location_city IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY us, transaction_id)
)
SELECT transaction_id, account_id, amount, txn_time, 'VELOCITY ABUSE' AS rule_triggered
FROM features WHERE count_10m > 5
UNION ALL
SELECT transaction_id, account_id, amount, txn_time, 'AMOUNT ANOMALY'
FROM features WHERE prior_count >= 1 AND amount * prior_count > 3 * prior_sum
UNION ALL
SELECT f.transaction_id, f.account_id, f.amount, f.txn_time, 'GEOGRAPHIC IMPOSSIBILITY'
FROM features f JOIN located l ON f.transaction_id = l.transaction_id
WHERE l.pc IS NOT NULL AND l.location_city <> l.pc AND f.us - l.pu <= 1800000000
UNION ALL
SELECT transaction_id, account_id, amount, txn_time, 'FLAGGED MERCHANT REPEAT'
FROM features WHERE flagged_merchant_count_7d > 2
UNION ALL
SELECT transaction_id, account_id, amount, txn_time, 'DORMANT ACCOUNT SPIKE'
FROM features WHERE prev_us IS NOT NULL AND us - prev_us > 5184000000000 AND amount > 10000
UNION ALL
SELECT transaction_id, account_id, amount, txn_time, 'ROUND AMOUNT CLUSTERING'
FROM features WHERE round_count_24h >= 3
