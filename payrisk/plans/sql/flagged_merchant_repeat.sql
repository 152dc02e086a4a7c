-- At a watch-listed merchant with more than two such rows in [t - 7 days, t].
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
)
SELECT transaction_id, account_id, amount, txn_time, 'FLAGGED MERCHANT REPEAT' AS rule_triggered
FROM (SELECT t.*, count(*) OVER (PARTITION BY t.account_id ORDER BY t.us
        RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS c
      FROM ok t JOIN merchants m ON t.merchant_id = m.merchant_id WHERE m.is_flagged)
WHERE c > 2
