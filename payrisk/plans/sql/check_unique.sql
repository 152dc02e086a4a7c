-- Values repeated in columns that must be unique.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, CAST(merchant_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1
UNION ALL
SELECT 'txns' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fraud_flags' AS table_name, 'flag_id' AS column_name, CAST(flag_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM fraud_flags WHERE flag_id IS NOT NULL GROUP BY flag_id HAVING count(*) > 1
