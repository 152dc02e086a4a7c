-- Unreviewed alerts with context, riskiest first.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
)
SELECT ff.flag_id, ff.transaction_id, ff.risk_score, ff.rule_triggered, ff.flagged_at,
       t.account_id, t.amount, t.txn_time, c.full_name AS customer_name, m.merchant_name
FROM fraud_flags ff
LEFT JOIN first_delivery t ON ff.transaction_id = t.transaction_id
LEFT JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN customers c ON a.customer_id = c.customer_id
LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
WHERE ff.reviewed = false
ORDER BY ff.risk_score DESC, ff.flagged_at ASC NULLS LAST, ff.flag_id ASC
