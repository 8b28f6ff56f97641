-- Monthly credits above 3 times and 100 kWh over the installation's median month (6+ months).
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
), typical AS (
  SELECT installation, median(CAST(received_kwh AS DOUBLE)) AS typical_kwh
  FROM monthly WHERE received_kwh IS NOT NULL GROUP BY installation HAVING count(*) >= 6
)
SELECT m.installation, m.month_start, m.received_kwh, t.typical_kwh,
       m.received_kwh / t.typical_kwh AS ratio
FROM monthly m JOIN typical t ON t.installation = m.installation
WHERE m.received_kwh > 3 * t.typical_kwh AND m.received_kwh > 100
