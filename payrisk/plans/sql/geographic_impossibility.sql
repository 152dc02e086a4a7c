-- City differs from the previous located row at most 30 minutes earlier.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
)
SELECT transaction_id, account_id, amount, txn_time, 'GEOGRAPHIC IMPOSSIBILITY' AS rule_triggered
FROM (SELECT *,
        lag(location_city) OVER w AS prev_city, lag(us) OVER w AS prev_us
      FROM ok WHERE location_city IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY us, transaction_id))
WHERE prev_city IS NOT NULL AND location_city <> prev_city AND us - prev_us <= 1800000000
