-- Alerts with reviewed exactly false.
SELECT * FROM fraud_flags WHERE reviewed = false
