-- Readings whose kWh text does not parse, with the failing column names.
WITH w AS (
  SELECT *, trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
            trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
), k AS (
  SELECT *, CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
                 WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS ok_o,
            CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
                 WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS ok_p
  FROM w
)
SELECT installation, reading_date, offpeak_text, peak_text, loaded_at, source_file,
       concat_ws(',', CASE WHEN ok_o IS NULL THEN 'offpeak_text' END,
                      CASE WHEN ok_p IS NULL THEN 'peak_text' END) AS reason
FROM k WHERE ok_o IS NULL OR ok_p IS NULL
