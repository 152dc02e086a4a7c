-- Alerts per UTC day with mean score and a seven-row rolling mean of daily counts.
WITH d AS (
  SELECT CAST(timezone('UTC', flagged_at) AS DATE) AS flag_day, count(flag_id) AS c,
         sum(risk_score) AS s, count(risk_score) AS n
  FROM fraud_flags GROUP BY 1
), r AS (
  SELECT *, sum(c) OVER w AS rs, count(c) OVER w AS rn FROM d
  WINDOW w AS (ORDER BY flag_day ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT flag_day, CAST(c AS BIGINT) AS daily_flag_count,
       CAST(CAST(CASE WHEN s < 0 THEN -((200 * (-s) + n) // (2 * n)) ELSE (200 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS daily_avg_risk_score,
       CAST(CAST(CASE WHEN rs < 0 THEN -((200 * (-rs) + rn) // (2 * rn)) ELSE (200 * rs + rn) // (2 * rn) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS rolling_7d_avg_flags
FROM r ORDER BY flag_day DESC
