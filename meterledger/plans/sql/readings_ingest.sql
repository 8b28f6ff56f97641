-- Readings whose two kWh texts both parse, with the parsed values.
WITH w AS (
  SELECT *, trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
            trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), k AS (
  SELECT *, CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
                 WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS offpeak_kwh,
            CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
                 WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS peak_kwh
  FROM w
)
SELECT installation, reading_date, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
       offpeak_kwh, peak_kwh, loaded_at, source_file
FROM k WHERE offpeak_kwh IS NOT NULL AND peak_kwh IS NOT NULL
