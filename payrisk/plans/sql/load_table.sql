-- The transaction feed as stored.
SELECT * FROM txns
