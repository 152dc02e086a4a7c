-- Above 10,000 when the previous admitted row is more than 60 days older.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
)
SELECT transaction_id, account_id, amount, txn_time, 'DORMANT ACCOUNT SPIKE' AS rule_triggered
FROM (SELECT *, lag(us) OVER (PARTITION BY account_id ORDER BY us, transaction_id) AS prev_us FROM ok)
WHERE prev_us IS NOT NULL AND us - prev_us > 5184000000000 AND amount > 10000
