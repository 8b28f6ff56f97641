-- Every reading as whole kWh with calendar buckets and labels.
WITH w AS (
  SELECT installation, reading_date,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), k AS (
  SELECT installation, reading_date,
         CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
              WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS offpeak_kwh,
         CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
              WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS peak_kwh
  FROM w
)
SELECT installation, reading_date,
       CAST(year(reading_date) AS INTEGER) AS reading_year,
       CAST(month(reading_date) AS INTEGER) AS reading_month,
       CAST(CASE WHEN month(reading_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semester,
       'Semestre_' || CASE WHEN month(reading_date) <= 6 THEN '1' ELSE '2' END || '_' || CAST(year(reading_date) AS VARCHAR) AS semester_label,
       strftime(reading_date, '%Y-%m') AS month_label,
       offpeak_kwh, peak_kwh, offpeak_kwh + peak_kwh AS received_kwh
FROM k
