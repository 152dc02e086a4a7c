-- Accounts that block deleting every customer: accounts with any transaction.
SELECT a.customer_id, a.account_id FROM accounts a
WHERE a.customer_id IN (SELECT customer_id FROM customers)
  AND EXISTS (SELECT 1 FROM txns t WHERE t.account_id = a.account_id)
