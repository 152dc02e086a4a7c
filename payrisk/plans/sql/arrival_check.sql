-- On-arrival alerts: velocity and 30-day amount rules over rows that had arrived by then.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
), s AS (
  SELECT t.transaction_id, t.amount,
    (SELECT count(*) FROM ok v WHERE v.account_id = t.account_id AND v.received_at <= t.received_at
       AND v.us >= t.us - 600000000 AND v.us <= t.us) AS c10,
    (SELECT count(*) FROM ok v WHERE v.account_id = t.account_id AND v.received_at <= t.received_at
       AND v.us >= t.us - 2592000000000 AND v.us < t.us) AS n30,
    (SELECT sum(v.amount) FROM ok v WHERE v.account_id = t.account_id
       AND v.received_at <= t.received_at
       AND v.us >= t.us - 2592000000000 AND v.us < t.us) AS s30
  FROM ok t
)
SELECT transaction_id, 'VELOCITY ABUSE, AMOUNT ANOMALY' AS rule_triggered, 45 AS risk_score
FROM s WHERE c10 > 5 AND n30 >= 1 AND amount * n30 > 3 * s30
