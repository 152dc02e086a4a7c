-- Alerts of every transaction in the feed.
SELECT * FROM fraud_flags f WHERE EXISTS (SELECT 1 FROM txns t WHERE t.transaction_id = f.transaction_id)
