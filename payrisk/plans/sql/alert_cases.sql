-- Cases: an account's alerted transactions, each at most 24 hours after the one before.
WITH first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
),
alerted AS (
  SELECT transaction_id, account_id, txn_time, amount,
         CASE WHEN txn_time <= lag(txn_time) OVER (PARTITION BY account_id ORDER BY txn_time, transaction_id)
                               + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
  FROM first_delivery WHERE transaction_id IN (SELECT transaction_id FROM fraud_flags)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY txn_time, transaction_id) AS case_number FROM alerted
),
spans AS (
  SELECT account_id, case_number, min(txn_time) AS first_time, max(txn_time) AS last_time,
         count(*) AS transactions, sum(amount) AS total_amount
  FROM numbered GROUP BY ALL
),
decisions AS (
  SELECT n.account_id, n.case_number, count(*) AS alerts, count(*) FILTER (f.reviewed = false) AS open_alerts,
         max(f.risk_score) AS highest_score
  FROM numbered n JOIN fraud_flags f USING (transaction_id) GROUP BY ALL
),
labels AS (
  SELECT n.account_id, n.case_number, unnest(string_split(f.rule_triggered, ', ')) AS label
  FROM numbered n JOIN fraud_flags f USING (transaction_id)
),
rules AS (
  SELECT account_id, case_number, string_agg(label, ', ' ORDER BY label) AS rules
  FROM (SELECT DISTINCT * FROM labels WHERE label <> '') GROUP BY ALL
)
SELECT s.account_id, s.first_time, s.last_time, s.transactions, d.alerts, d.open_alerts, d.highest_score,
       s.total_amount, coalesce(r.rules, '') AS rules
FROM spans s
JOIN decisions d ON s.account_id IS NOT DISTINCT FROM d.account_id AND s.case_number = d.case_number
LEFT JOIN rules r ON s.account_id IS NOT DISTINCT FROM r.account_id AND s.case_number = r.case_number
