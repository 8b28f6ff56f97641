-- Calendar months without a reading strictly between a subscriber's first and last reading months.
WITH s AS (
  SELECT subscriber_id, replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), present AS (
  SELECT DISTINCT s.subscriber_id, s.installation, CAST(date_trunc('month', r.reading_date) AS DATE) AS month_start
  FROM readings r JOIN s ON s.installation = r.installation
), span AS (
  SELECT subscriber_id, installation, min(month_start) AS lo, max(month_start) AS hi
  FROM present GROUP BY subscriber_id, installation
)
SELECT sp.subscriber_id, sp.installation, CAST(g.m AS DATE) AS month_start
FROM span sp, LATERAL generate_series(sp.lo + INTERVAL 1 MONTH, sp.hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH) g(m)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.subscriber_id = sp.subscriber_id
                  AND p.month_start = CAST(g.m AS DATE))
