-- Violations that refuse inserting the whole feed into an empty transaction store.
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'transaction_id' AS column_name, 'not_null' AS violation FROM txns WHERE transaction_id IS NULL
UNION
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'account_id' AS column_name, 'not_null' AS violation FROM txns WHERE account_id IS NULL
UNION
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'amount' AS column_name, 'not_null' AS violation FROM txns WHERE amount IS NULL
UNION
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'txn_time' AS column_name, 'not_null' AS violation FROM txns WHERE txn_time IS NULL
UNION
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'txn_type' AS column_name, 'not_null' AS violation FROM txns WHERE txn_type IS NULL
UNION
SELECT 'txns' AS table_name, CAST(transaction_id AS VARCHAR) AS record_key, 'status' AS column_name, 'not_null' AS violation FROM txns WHERE status IS NULL
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'txn_type', 'enum' FROM txns WHERE txn_type NOT IN ('debit', 'credit', 'reversal')
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'status', 'enum' FROM txns WHERE status NOT IN ('success', 'failed', 'pending', 'reversed')
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'amount', 'range' FROM txns WHERE amount <= 0
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'currency', 'length' FROM txns WHERE length(currency) > 3
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'location_city', 'length' FROM txns WHERE length(location_city) > 100
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'location_country', 'length' FROM txns WHERE length(location_country) > 100
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'device_id', 'length' FROM txns WHERE length(device_id) > 100
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'transaction_id', 'format' FROM txns WHERE NOT regexp_full_match(transaction_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'ip_address', 'format' FROM txns WHERE NOT regexp_full_match(ip_address, '^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|([0-9a-fA-F]{1,4}:){1,7}:|([0-9a-fA-F]{1,4}:){1,6}:[0-9a-fA-F]{1,4}|([0-9a-fA-F]{1,4}:){1,5}(:[0-9a-fA-F]{1,4}){1,2}|([0-9a-fA-F]{1,4}:){1,4}(:[0-9a-fA-F]{1,4}){1,3}|([0-9a-fA-F]{1,4}:){1,3}(:[0-9a-fA-F]{1,4}){1,4}|([0-9a-fA-F]{1,4}:){1,2}(:[0-9a-fA-F]{1,4}){1,5}|[0-9a-fA-F]{1,4}:(:[0-9a-fA-F]{1,4}){1,6}|:((:[0-9a-fA-F]{1,4}){1,7}|:)|([0-9a-fA-F]{1,4}:){6}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|::(ffff(:0{1,4})?:)?(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|([0-9a-fA-F]{1,4}:){1,5}:(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3})$')
UNION
SELECT 'txns', CAST(c.transaction_id AS VARCHAR), 'account_id', 'reference' FROM txns c
WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
UNION
SELECT 'txns', CAST(c.transaction_id AS VARCHAR), 'merchant_id', 'reference' FROM txns c
WHERE c.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = c.merchant_id)
UNION
SELECT 'txns', CAST(transaction_id AS VARCHAR), 'transaction_id', 'unique' FROM txns
GROUP BY transaction_id HAVING count(*) > 1
