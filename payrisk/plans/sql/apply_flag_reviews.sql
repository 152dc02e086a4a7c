-- Alerts after applying each flag's last review decision (latest decided_at, then review_id).
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flag_id ORDER BY decided_at DESC, review_id DESC) AS k
    FROM flag_reviews) WHERE k = 1
)
SELECT f.flag_id, f.transaction_id, f.rule_triggered, f.risk_score, f.flagged_at,
       CASE WHEN l.flag_id IS NULL THEN f.reviewed ELSE l.reviewed END AS reviewed,
       CASE WHEN l.flag_id IS NULL THEN f.reviewer_notes ELSE l.reviewer_notes END AS reviewer_notes
FROM fraud_flags f LEFT JOIN last l ON f.flag_id = l.flag_id
