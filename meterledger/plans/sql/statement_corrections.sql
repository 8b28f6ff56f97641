-- Subscriber-months whose current reading differs from the one known 60 days after the month.
WITH r AS (
  SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         date_diff('day', CAST(date_trunc('month', reading_date) + INTERVAL 1 MONTH AS DATE), CAST(loaded_at AS DATE)) <= 60 AS known,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), k AS (
  SELECT *, (CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
                  WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END)
          + (CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
                  WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END) AS kwh
  FROM r
), now AS (
  SELECT installation, month_start, kwh FROM k
  QUALIFY row_number() OVER (PARTITION BY installation, month_start
                             ORDER BY loaded_at DESC, reading_date DESC, offpeak_text DESC NULLS LAST,
                                      peak_text DESC NULLS LAST, source_file DESC) = 1
), sent AS (
  SELECT installation, month_start, kwh FROM k WHERE known
  QUALIFY row_number() OVER (PARTITION BY installation, month_start
                             ORDER BY loaded_at DESC, reading_date DESC, offpeak_text DESC NULLS LAST,
                                      peak_text DESC NULLS LAST, source_file DESC) = 1
)
SELECT s.subscriber_id, n.installation, n.month_start, b.installation IS NOT NULL AS was_sent,
       b.kwh AS sent_kwh, n.kwh AS current_kwh,
       n.kwh - CASE WHEN b.installation IS NULL THEN 0 ELSE b.kwh END AS change_kwh
FROM now n
LEFT JOIN sent b ON b.installation = n.installation AND b.month_start = n.month_start
JOIN (SELECT subscriber_id, replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
      FROM subscribers) s ON s.installation = n.installation
WHERE b.installation IS NULL OR b.kwh IS DISTINCT FROM n.kwh
