-- Credited installations that no subscriber's installation equals.
WITH w AS (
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
SELECT installation, count(*) AS row_count,
       CAST(date_trunc('month', min(reading_date)) AS DATE) AS first_month,
       CAST(date_trunc('month', max(reading_date)) AS DATE) AS last_month,
       CAST(sum(received_kwh) AS BIGINT) AS received_kwh
FROM r
WHERE installation NOT IN (
  SELECT replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '')
  FROM subscribers WHERE composite_key IS NOT NULL)
GROUP BY installation
