-- A multiple of 1,000 with at least three such rows in [t - 24 h, t].
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
)
SELECT transaction_id, account_id, amount, txn_time, 'ROUND AMOUNT CLUSTERING' AS rule_triggered
FROM (SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY us
        RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS c
      FROM ok WHERE amount % 1000 = 0)
WHERE c >= 3
