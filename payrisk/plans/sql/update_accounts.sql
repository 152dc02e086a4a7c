-- Accounts after applying each account's valid updates in (changed_at, update_id) order.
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
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) AS k
    FROM valid) WHERE k = 1
)
SELECT a.account_id,
  CASE WHEN l.account_id IS NULL THEN a.customer_id ELSE l.customer_id END AS customer_id,
  CASE WHEN l.account_id IS NULL THEN a.account_type ELSE l.account_type END AS account_type,
  CASE WHEN l.account_id IS NULL THEN a.balance ELSE l.balance END AS balance,
  CASE WHEN l.account_id IS NULL THEN a.currency ELSE l.currency END AS currency,
  CASE WHEN l.account_id IS NULL THEN a.is_active ELSE l.is_active END AS is_active,
  CASE WHEN l.account_id IS NULL THEN a.opened_at ELSE l.opened_at END AS opened_at
FROM accounts a LEFT JOIN last l ON a.account_id = l.account_id
