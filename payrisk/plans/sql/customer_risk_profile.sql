-- Per customer with accounts: counts over (account, transaction, alert) pairs and a risk level.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), pairs AS (
  SELECT c.customer_id, c.full_name, t.transaction_id, ff.flag_id, ff.risk_score, ff.rule_triggered
  FROM customers c
  JOIN accounts a ON c.customer_id = a.customer_id
  LEFT JOIN first_delivery t ON a.account_id = t.account_id
  LEFT JOIN fraud_flags ff ON t.transaction_id = ff.transaction_id
), stats AS (
  SELECT customer_id, full_name, CAST(count(transaction_id) AS BIGINT) AS total_transactions,
         CAST(count(flag_id) AS BIGINT) AS total_flagged_transactions,
         CAST(max(risk_score) AS INTEGER) AS highest_risk_score
  FROM pairs GROUP BY customer_id, full_name
), labels AS (
  SELECT customer_id, rule_triggered, count(*) AS n FROM pairs
  WHERE rule_triggered IS NOT NULL GROUP BY 1, 2
), usual AS (
  SELECT customer_id, rule_triggered AS most_common_rule FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, rule_triggered ASC) AS k
    FROM labels) WHERE k = 1
)
SELECT s.customer_id, s.full_name, s.total_transactions, s.total_flagged_transactions,
       s.highest_risk_score, u.most_common_rule,
       CASE WHEN s.total_transactions = 0 THEN 'LOW'
            WHEN s.total_flagged_transactions * 10 > s.total_transactions
                 OR s.highest_risk_score >= 80 THEN 'HIGH'
            WHEN s.total_flagged_transactions * 20 > s.total_transactions
                 OR s.highest_risk_score >= 40 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM stats s LEFT JOIN usual u ON s.customer_id = u.customer_id
