-- Three-month moving average of the current monthly credit per installation.
WITH latest AS (
SELECT installation, month_start, reading_date, offpeak_text, peak_text, loaded_at, source_file, versions
FROM (
  SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         count(*) OVER (PARTITION BY installation, date_trunc('month', reading_date)) AS versions,
         row_number() OVER (PARTITION BY installation, date_trunc('month', reading_date)
                            ORDER BY loaded_at DESC NULLS LAST, reading_date DESC NULLS LAST,
                                     offpeak_text DESC NULLS LAST, peak_text DESC NULLS LAST,
                                     source_file DESC NULLS LAST) AS rn
  FROM readings
) WHERE rn = 1
), monthly AS (
  SELECT installation, month_start, (CASE WHEN regexp_full_match(trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)), '[+-]?') THEN 0::BIGINT WHEN regexp_full_match(trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS BIGINT) END) + (CASE WHEN regexp_full_match(trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)), '[+-]?') THEN 0::BIGINT WHEN regexp_full_match(trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS BIGINT) END) AS received_kwh
  FROM latest
)
SELECT installation, month_start, received_kwh,
       avg(CAST(received_kwh AS DOUBLE)) OVER w AS avg_3m,
       CAST(count(received_kwh) OVER w AS INTEGER) AS months_used
FROM monthly
WINDOW w AS (PARTITION BY installation ORDER BY year(month_start) * 12 + month(month_start)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
