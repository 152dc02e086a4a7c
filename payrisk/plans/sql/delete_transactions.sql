-- Feed rows left after deleting the busiest account's rows of the last 30 days of the span.
WITH p AS (
  SELECT (SELECT account_id FROM txns GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1) AS acct,
         (SELECT max(txn_time) FROM txns) + INTERVAL 1 MICROSECOND - INTERVAL 30 DAY AS after
)
SELECT t.* FROM txns t, p
WHERE NOT coalesce(t.account_id = p.acct AND t.txn_time > p.after, false)
