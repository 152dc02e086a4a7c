-- Alerts per UTC month of flagged_at and merchant category.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), g AS (
  SELECT timezone('UTC', date_trunc('month', timezone('UTC', ff.flagged_at))) AS month,
         m.category AS merchant_category, count(ff.flag_id) AS total_flags,
         sum(t.amount) AS amt, sum(ff.risk_score) AS s, count(ff.risk_score) AS n
  FROM fraud_flags ff
  JOIN first_delivery t ON ff.transaction_id = t.transaction_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  GROUP BY 1, 2
)
SELECT month, merchant_category, CAST(total_flags AS BIGINT) AS total_flags,
       CAST(amt AS DECIMAL(25,2)) AS total_flagged_amount,
       CAST(CAST(CASE WHEN s < 0 THEN -((200 * (-s) + n) // (2 * n)) ELSE (200 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS average_risk_score
FROM g
