-- Every first delivery in the feed's whole time span, newest first.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
)
SELECT * FROM first_delivery
WHERE txn_time >= (SELECT min(txn_time) FROM txns)
  AND txn_time < (SELECT max(txn_time) FROM txns) + INTERVAL 1 MICROSECOND
ORDER BY txn_time DESC, transaction_id ASC
