-- Installations with at least 1% of all positive credited energy, with their exact share.
WITH w AS (
  SELECT installation,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), r AS (
  SELECT installation,
         (CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END)
       + (CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END) AS kwh
  FROM w
), per AS (SELECT installation, sum(kwh) AS kwh FROM r WHERE kwh > 0 GROUP BY installation)
SELECT installation, CAST(kwh AS DOUBLE) / (SELECT CAST(sum(kwh) AS DOUBLE) FROM per) AS share
FROM per WHERE CAST(kwh AS DOUBLE) / (SELECT CAST(sum(kwh) AS DOUBLE) FROM per) >= 0.01
