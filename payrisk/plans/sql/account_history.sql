-- The busiest account's admitted transactions over the whole span, in time order.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
)
SELECT * FROM first_delivery
WHERE status = 'success' AND amount > 0
  AND account_id = (SELECT account_id FROM txns GROUP BY account_id
                    ORDER BY count(*) DESC, account_id ASC LIMIT 1)
  AND txn_time >= (SELECT min(txn_time) FROM txns)
  AND txn_time < (SELECT max(txn_time) FROM txns) + INTERVAL 1 MICROSECOND
ORDER BY txn_time, transaction_id
