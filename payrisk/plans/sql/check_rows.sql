-- Every row-rule violation of the five stored tables, once per (table, key, column, kind).
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_key, 'customer_id' AS column_name, 'not_null' AS violation FROM customers WHERE customer_id IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_key, 'full_name' AS column_name, 'not_null' AS violation FROM customers WHERE full_name IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_key, 'email' AS column_name, 'not_null' AS violation FROM customers WHERE email IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'full_name', 'length' FROM customers WHERE length(full_name) > 255
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'email', 'length' FROM customers WHERE length(email) > 255
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'phone', 'length' FROM customers WHERE length(phone) > 50
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'customer_id', 'format' FROM customers WHERE NOT regexp_full_match(customer_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION
SELECT 'accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_key, 'account_id' AS column_name, 'not_null' AS violation FROM accounts WHERE account_id IS NULL
UNION
SELECT 'accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_key, 'customer_id' AS column_name, 'not_null' AS violation FROM accounts WHERE customer_id IS NULL
UNION
SELECT 'accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_key, 'account_type' AS column_name, 'not_null' AS violation FROM accounts WHERE account_type IS NULL
UNION
SELECT 'accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_key, 'balance' AS column_name, 'not_null' AS violation FROM accounts WHERE balance IS NULL
UNION
SELECT 'accounts', CAST(account_id AS VARCHAR), 'account_type', 'enum' FROM accounts WHERE account_type NOT IN ('savings', 'current', 'wallet')
UNION
SELECT 'accounts', CAST(account_id AS VARCHAR), 'balance', 'range' FROM accounts WHERE balance < 0
UNION
SELECT 'accounts', CAST(account_id AS VARCHAR), 'currency', 'length' FROM accounts WHERE length(currency) > 3
UNION
SELECT 'accounts', CAST(account_id AS VARCHAR), 'customer_id', 'format' FROM accounts WHERE NOT regexp_full_match(customer_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION
SELECT 'merchants' AS table_name, CAST(merchant_id AS VARCHAR) AS record_key, 'merchant_id' AS column_name, 'not_null' AS violation FROM merchants WHERE merchant_id IS NULL
UNION
SELECT 'merchants' AS table_name, CAST(merchant_id AS VARCHAR) AS record_key, 'merchant_name' AS column_name, 'not_null' AS violation FROM merchants WHERE merchant_name IS NULL
UNION
SELECT 'merchants' AS table_name, CAST(merchant_id AS VARCHAR) AS record_key, 'category' AS column_name, 'not_null' AS violation FROM merchants WHERE category IS NULL
UNION
SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'category', 'enum' FROM merchants WHERE category NOT IN ('food', 'electronics', 'gambling', 'travel', 'utility')
UNION
SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'merchant_name', 'length' FROM merchants WHERE length(merchant_name) > 255
UNION
SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'city', 'length' FROM merchants WHERE length(city) > 100
UNION
SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'country', 'length' FROM merchants WHERE length(country) > 100
UNION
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
SELECT 'fraud_flags' AS table_name, CAST(flag_id AS VARCHAR) AS record_key, 'flag_id' AS column_name, 'not_null' AS violation FROM fraud_flags WHERE flag_id IS NULL
UNION
SELECT 'fraud_flags' AS table_name, CAST(flag_id AS VARCHAR) AS record_key, 'transaction_id' AS column_name, 'not_null' AS violation FROM fraud_flags WHERE transaction_id IS NULL
UNION
SELECT 'fraud_flags' AS table_name, CAST(flag_id AS VARCHAR) AS record_key, 'rule_triggered' AS column_name, 'not_null' AS violation FROM fraud_flags WHERE rule_triggered IS NULL
UNION
SELECT 'fraud_flags' AS table_name, CAST(flag_id AS VARCHAR) AS record_key, 'risk_score' AS column_name, 'not_null' AS violation FROM fraud_flags WHERE risk_score IS NULL
UNION
SELECT 'fraud_flags', CAST(flag_id AS VARCHAR), 'risk_score', 'range' FROM fraud_flags WHERE risk_score < 0 OR risk_score > 100
UNION
SELECT 'fraud_flags', CAST(flag_id AS VARCHAR), 'transaction_id', 'format' FROM fraud_flags WHERE NOT regexp_full_match(transaction_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
