-- One audit row per valid account update with JSON images before and after it.
WITH once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY changed_at) AS rn FROM account_updates)
  WHERE rn = 1
), valid AS (
  SELECT u.* FROM once u
  WHERE u.balance >= 0 AND u.account_type IN ('savings', 'current', 'wallet')
    AND (u.currency IS NULL OR length(u.currency) <= 3)
    AND EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = u.account_id)
    AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)
), seq AS (
  SELECT account_id, customer_id, account_type, balance, currency, is_active, opened_at,
         0 AS stage, CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS BIGINT) AS update_id,
         CAST(NULL AS VARCHAR) AS changed_by
  FROM accounts WHERE account_id IN (SELECT account_id FROM valid)
  UNION ALL
  SELECT account_id, customer_id, account_type, balance, currency, is_active, opened_at,
         1, changed_at, update_id, changed_by
  FROM valid
), img AS (
  SELECT *, CAST(json_object('account_id', account_id, 'customer_id', customer_id,
      'account_type', account_type, 'balance', balance, 'currency', currency,
      'is_active', is_active,
      'opened_at', strftime(timezone('UTC', opened_at), '%Y-%m-%dT%H:%M:%S.%fZ')) AS VARCHAR) AS j
  FROM seq
), chained AS (
  SELECT *, lag(j) OVER (PARTITION BY account_id ORDER BY stage, changed_at, update_id) AS prev_j
  FROM img
)
SELECT update_id, 'accounts' AS table_name, 'UPDATE' AS operation,
       CAST(account_id AS VARCHAR) AS record_id, changed_at, changed_by,
       prev_j AS old_data, j AS new_data
FROM chained WHERE stage = 1
