-- Rows whose foreign key names no parent row.
SELECT 'accounts' AS table_name, CAST(c.account_id AS VARCHAR) AS record_key, 'customer_id' AS column_name, CAST(c.customer_id AS VARCHAR) AS missing_value FROM accounts c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers WHERE customers.customer_id = c.customer_id)
UNION
SELECT 'txns' AS table_name, CAST(c.transaction_id AS VARCHAR) AS record_key, 'account_id' AS column_name, CAST(c.account_id AS VARCHAR) AS missing_value FROM txns c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts WHERE accounts.account_id = c.account_id)
UNION
SELECT 'txns' AS table_name, CAST(c.transaction_id AS VARCHAR) AS record_key, 'merchant_id' AS column_name, CAST(c.merchant_id AS VARCHAR) AS missing_value FROM txns c WHERE c.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants WHERE merchants.merchant_id = c.merchant_id)
UNION
SELECT 'fraud_flags' AS table_name, CAST(c.flag_id AS VARCHAR) AS record_key, 'transaction_id' AS column_name, CAST(c.transaction_id AS VARCHAR) AS missing_value FROM fraud_flags c WHERE c.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM txns WHERE txns.transaction_id = c.transaction_id)
