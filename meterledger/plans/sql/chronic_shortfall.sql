-- Runs of three or more calendar-consecutive months with a negative monthly gap.
WITH gaps AS (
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
  SELECT subscriber_id, month_start, sum(gap_kwh) AS gap_kwh FROM gaps GROUP BY subscriber_id, month_start
), neg AS (
  SELECT *, year(month_start) * 12 + month(month_start)
            - row_number() OVER (PARTITION BY subscriber_id ORDER BY month_start) AS grp
  FROM monthly WHERE gap_kwh < 0
)
SELECT subscriber_id, min(month_start) AS run_start, max(month_start) AS run_end,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(gap_kwh) AS BIGINT) AS total_gap
FROM neg GROUP BY subscriber_id, grp HAVING count(*) >= 3
