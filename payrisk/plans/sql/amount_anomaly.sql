-- Amount above 3 x the mean of the previous 30 admitted rows (exact comparison).
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM first_delivery WHERE status = 'success' AND amount > 0
)
SELECT transaction_id, account_id, amount, txn_time, 'AMOUNT ANOMALY' AS rule_triggered
FROM (SELECT *,
        count(*) OVER w AS n, sum(amount) OVER w AS s FROM ok
      WINDOW w AS (PARTITION BY account_id ORDER BY us, transaction_id
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
WHERE n >= 1 AND amount * n > 3 * s
