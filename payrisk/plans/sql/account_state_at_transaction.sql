-- Each transaction with the account state in force at its txn_time.
WITH first_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY changed_at) AS rn FROM account_updates)
  WHERE rn = 1
), valid AS (
  SELECT u.* FROM once u
  WHERE u.balance >= 0 AND u.account_type IN ('savings', 'current', 'wallet')
    AND (u.currency IS NULL OR length(u.currency) <= 3)
    AND EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = u.account_id)
    AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)
), last_change AS (
  SELECT * FROM (
    SELECT t.transaction_id AS tid, u.*,
      row_number() OVER (PARTITION BY t.transaction_id ORDER BY u.changed_at DESC, u.update_id DESC) AS k
    FROM first_delivery t JOIN valid u ON u.account_id = t.account_id AND u.changed_at <= t.txn_time)
  WHERE k = 1
)
SELECT t.transaction_id, t.account_id, t.txn_time, t.amount, u.update_id,
  CASE WHEN u.update_id IS NULL THEN a.customer_id ELSE u.customer_id END AS customer_id,
  CASE WHEN u.update_id IS NULL THEN a.account_type ELSE u.account_type END AS account_type,
  CASE WHEN u.update_id IS NULL THEN a.balance ELSE u.balance END AS balance,
  CASE WHEN u.update_id IS NULL THEN a.currency ELSE u.currency END AS currency,
  CASE WHEN u.update_id IS NULL THEN a.is_active ELSE u.is_active END AS is_active
FROM first_delivery t
LEFT JOIN last_change u ON u.tid = t.transaction_id
LEFT JOIN accounts a ON a.account_id = t.account_id
