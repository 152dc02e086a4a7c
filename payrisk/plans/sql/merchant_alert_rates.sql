-- Per merchant: admitted transactions, those with an alert, and their percentage.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), ok AS (
  SELECT * FROM first_delivery WHERE status = 'success' AND amount > 0
), per AS (
  SELECT ok.merchant_id, count(*) AS n,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fraud_flags f
                                         WHERE f.transaction_id = ok.transaction_id)) AS k
  FROM ok GROUP BY ok.merchant_id
)
SELECT m.merchant_id, m.merchant_name, m.category, CAST(per.n AS BIGINT) AS transactions,
       CAST(per.k AS BIGINT) AS flagged_transactions, CAST(CAST(CASE WHEN (100 * per.k) < 0 THEN -((200 * (-(100 * per.k)) + per.n) // (2 * per.n)) ELSE (200 * (100 * per.k) + per.n) // (2 * per.n) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS flagged_percent
FROM merchants m JOIN per ON m.merchant_id = per.merchant_id
