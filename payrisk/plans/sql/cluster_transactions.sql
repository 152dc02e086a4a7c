-- The clustered copy holds exactly the feed's rows.
SELECT * FROM txns
