-- Energy owed after each month, walking each subscriber's months in order:
-- owed = max(0, previous owed - month gap), starting from 0.
WITH RECURSIVE gaps AS (
  WITH subs AS (
  SELECT subscriber_id, plan_id,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), w AS (
  SELECT installation, reading_date,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), r AS (
  SELECT installation, reading_date,
         (CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END)
       + (CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END) AS received_kwh
  FROM w
)
SELECT s.subscriber_id, r.installation, r.reading_date,
       CAST(date_trunc('month', r.reading_date) AS DATE) AS month_start,
       s.plan_id, p.contracted_kwh, r.received_kwh,
       CASE WHEN r.received_kwh > 0 THEN r.received_kwh - p.contracted_kwh ELSE 0 END AS gap_kwh
FROM r JOIN subs s ON s.installation = r.installation
       JOIN plans p ON p.plan_id = s.plan_id
), monthly AS (
  SELECT subscriber_id, month_start, CAST(coalesce(sum(gap_kwh), 0) AS BIGINT) AS gap_kwh,
         row_number() OVER (PARTITION BY subscriber_id ORDER BY month_start) AS pos
  FROM gaps GROUP BY subscriber_id, month_start
), walk AS (
  SELECT subscriber_id, month_start, gap_kwh, pos, greatest(0, -gap_kwh) AS owed_kwh
  FROM monthly WHERE pos = 1
  UNION ALL
  SELECT m.subscriber_id, m.month_start, m.gap_kwh, m.pos, greatest(0, w.owed_kwh - m.gap_kwh)
  FROM walk w JOIN monthly m ON m.subscriber_id = w.subscriber_id AND m.pos = w.pos + 1
)
SELECT subscriber_id, month_start, gap_kwh, CAST(owed_kwh AS BIGINT) AS owed_kwh FROM walk
