-- Monthly summary after a batch scan appends its alerts (flagged at the feed's latest arrival).
WITH cand_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns c
    WHERE NOT EXISTS (SELECT 1 FROM fraud_flags f WHERE f.transaction_id = c.transaction_id AND f.reviewed))
  WHERE rn = 1
), ok AS (
  SELECT *, epoch_us(txn_time) AS us FROM cand_delivery WHERE status = 'success' AND amount > 0
), marked AS (
  SELECT ok.*, coalesce(m.is_flagged, false) AS at_flagged, (ok.amount % 1000 = 0) AS is_round
  FROM ok LEFT JOIN merchants m ON ok.merchant_id = m.merchant_id
), features AS (
  SELECT transaction_id, account_id, amount, txn_time, location_city, us,
    count(*) OVER (PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS count_10m,
    CAST(count(*) OVER prior AS INTEGER) AS prior_count,
    sum(amount) OVER prior AS prior_sum,
    lag(location_city) OVER seq AS prev_city,
    lag(txn_time) OVER seq AS prev_time,
    lag(us) OVER seq AS prev_us,
    CASE WHEN at_flagged THEN CAST(sum(CASE WHEN at_flagged THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS BIGINT) END AS flagged_merchant_count_7d,
    CASE WHEN is_round THEN CAST(sum(CASE WHEN is_round THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id ORDER BY us
      RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS BIGINT) END AS round_count_24h
  FROM marked
  WINDOW seq AS (PARTITION BY account_id ORDER BY us, transaction_id),
         prior AS (PARTITION BY account_id ORDER BY us, transaction_id
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), scores AS (
  SELECT transaction_id, account_id, txn_time,
    CASE WHEN count_10m > 5 THEN 25 ELSE 0 END AS score_velocity,
    CASE WHEN prior_count >= 1 AND amount * prior_count > 3 * prior_sum THEN 20 ELSE 0 END AS score_amount,
    CASE WHEN prev_city IS NOT NULL AND location_city IS NOT NULL AND location_city <> prev_city
         AND us - prev_us <= 1800000000 THEN 30 ELSE 0 END AS score_geo,
    CASE WHEN flagged_merchant_count_7d > 2 THEN 15 ELSE 0 END AS score_merchant,
    CASE WHEN prev_us IS NOT NULL AND us - prev_us > 5184000000000 AND amount > 10000
         THEN 20 ELSE 0 END AS score_dormancy,
    CASE WHEN round_count_24h >= 3 THEN 10 ELSE 0 END AS score_round
  FROM features
), scored AS (
  SELECT transaction_id, account_id,
    CAST(score_velocity + score_amount + score_geo + score_merchant + score_dormancy + score_round
         AS INTEGER) AS total_risk_score,
    concat_ws(', ',
      CASE WHEN score_velocity > 0 THEN 'VELOCITY ABUSE' END,
      CASE WHEN score_amount > 0 THEN 'AMOUNT ANOMALY' END,
      CASE WHEN score_geo > 0 THEN 'GEOGRAPHIC IMPOSSIBILITY' END,
      CASE WHEN score_merchant > 0 THEN 'FLAGGED MERCHANT REPEAT' END,
      CASE WHEN score_dormancy > 0 THEN 'DORMANT ACCOUNT SPIKE' END,
      CASE WHEN score_round > 0 THEN 'ROUND AMOUNT CLUSTERING' END) AS rules_triggered
  FROM scores
), first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM txns)
  WHERE rn = 1
), combined AS (
  SELECT flag_id, transaction_id, risk_score, flagged_at FROM fraud_flags
  UNION ALL
  SELECT 0, s.transaction_id, least(s.total_risk_score, 100),
         (SELECT max(received_at) FROM txns)
  FROM scored s
  WHERE s.total_risk_score >= 40
    AND NOT EXISTS (SELECT 1 FROM fraud_flags f WHERE f.transaction_id = s.transaction_id)
), g AS (
  SELECT timezone('UTC', date_trunc('month', timezone('UTC', ff.flagged_at))) AS month,
         m.category AS merchant_category, count(ff.flag_id) AS total_flags,
         sum(t.amount) AS amt, sum(ff.risk_score) AS s, count(ff.risk_score) AS n
  FROM combined ff
  JOIN first_delivery t ON ff.transaction_id = t.transaction_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  GROUP BY 1, 2
)
SELECT month, merchant_category, CAST(total_flags AS BIGINT) AS total_flags,
       CAST(amt AS DECIMAL(25,2)) AS total_flagged_amount,
       CAST(CAST(CASE WHEN s < 0 THEN -((200 * (-s) + n) // (2 * n)) ELSE (200 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS average_risk_score
FROM g
