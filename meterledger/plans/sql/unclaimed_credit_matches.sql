-- Unclaimed installations and the subscribers whose number has the same digits, leading zeros aside.
WITH claimed AS (
  SELECT replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers WHERE composite_key IS NOT NULL
), r AS (
  SELECT installation, date_trunc('month', reading_date) AS m,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings
  WHERE installation NOT IN (SELECT installation FROM claimed)
  QUALIFY row_number() OVER (PARTITION BY installation, date_trunc('month', reading_date)
                             ORDER BY loaded_at DESC, reading_date DESC, offpeak_text DESC NULLS LAST,
                                      peak_text DESC NULLS LAST, source_file DESC) = 1
), orphans AS (
  SELECT installation, ltrim(regexp_replace(installation, '[^0-9]', '', 'g'), '0') AS number, count(*) AS months,
         CAST(sum((CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
                        WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END)
                + (CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
                        WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END)) AS BIGINT) AS received_kwh
  FROM r GROUP BY installation
), keys AS (
  SELECT subscriber_id,
         ltrim(regexp_replace(CASE WHEN instr(composite_key, '#') > 0 THEN split_part(composite_key, '#', 2)
                                   ELSE composite_key END, '[^0-9]', '', 'g'), '0') AS number
  FROM subscribers
)
SELECT o.installation, k.subscriber_id, count(*) OVER (PARTITION BY o.installation) AS candidates, o.months, o.received_kwh
FROM orphans o JOIN keys k ON k.number = o.number
WHERE k.number <> ''
