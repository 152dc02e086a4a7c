-- Feed rows except transactions carrying a reviewed alert.
SELECT * FROM txns t
WHERE NOT EXISTS (SELECT 1 FROM fraud_flags f WHERE f.transaction_id = t.transaction_id AND f.reviewed)
