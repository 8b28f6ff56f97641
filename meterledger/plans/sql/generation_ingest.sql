-- Current generation row per generator and month, with parsed kWh.
WITH g AS (
  SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         count(*) OVER (PARTITION BY generator, date_trunc('month', reading_date)) AS versions,
         row_number() OVER (PARTITION BY generator, date_trunc('month', reading_date)
                            ORDER BY loaded_at DESC NULLS LAST, reading_date DESC NULLS LAST,
                                     offpeak_text DESC NULLS LAST, peak_text DESC NULLS LAST) AS rn
  FROM generation
), w AS (
  SELECT *, trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
            trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM g WHERE rn = 1
)
SELECT generator, month_start, reading_date,
       CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
            WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS generated_kwh,
       CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
            WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS peak_kwh,
       loaded_at, versions
FROM w
