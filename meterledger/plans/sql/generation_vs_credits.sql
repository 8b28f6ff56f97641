-- Per plant and month: its generator's current output against energy credited to its subscribers.
WITH facts AS (
  WITH subs AS (
  SELECT subscriber_id, plan_id, partner_id,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), hist AS (
  SELECT * FROM (
    SELECT plan_id, CAST(date_trunc('month', changed_at) AS DATE) AS month_start,
           contracted_kwh, monthly_fee, nominal_discount_pct,
           row_number() OVER (PARTITION BY plan_id, date_trunc('month', changed_at)
                              ORDER BY changed_at DESC, contracted_kwh DESC NULLS LAST,
                                       monthly_fee DESC NULLS LAST, nominal_discount_pct DESC NULLS LAST) AS rn
    FROM plan_history) WHERE rn = 1
), w AS (
  SELECT installation, reading_date,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings WHERE reading_date >= DATE '2022-01-01'
), r AS (
  SELECT installation, reading_date,
         CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         CAST(year(reading_date) AS INTEGER) AS reading_year,
         CAST(CASE WHEN month(reading_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS tariff_semester,
         (CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END)
       + (CASE WHEN regexp_full_match(p, '[+-]?') THEN 0::BIGINT
               WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END) AS received_kwh
  FROM w
), j AS (
  SELECT s.subscriber_id, l.plant_id, pl.plant_name, pl.utility_id, s.partner_id, pa.partner_name,
         r.month_start, r.reading_year, r.tariff_semester, r.reading_date, r.installation,
         coalesce(h.contracted_kwh, p.contracted_kwh) AS contracted_kwh,
         coalesce(h.monthly_fee, p.monthly_fee) AS monthly_fee,
         coalesce(h.nominal_discount_pct, p.nominal_discount_pct) AS nominal_discount_pct,
         r.received_kwh, s.plan_id, t.tariff
  FROM r
  JOIN subs s ON s.installation = r.installation
  JOIN plans p ON p.plan_id = s.plan_id
  LEFT JOIN hist h ON h.plan_id = p.plan_id AND h.month_start = r.month_start
  JOIN plant_links l ON l.subscriber_id = s.subscriber_id
  JOIN plants pl ON pl.plant_id = l.plant_id
  JOIN partners pa ON pa.partner_id = s.partner_id
  JOIN tariffs t ON t.utility_id = pl.utility_id AND t.tariff_year = r.reading_year
                AND t.tariff_semester = r.tariff_semester
), c AS (
  SELECT *, CAST(monthly_fee * 100 AS BIGINT) AS f, CAST(contracted_kwh AS BIGINT) AS k,
         CAST(tariff * 10000 AS BIGINT) AS tt
  FROM j
)
SELECT subscriber_id, plant_id, plant_name, utility_id, partner_id, partner_name, month_start,
       reading_year, tariff_semester, reading_date, installation, contracted_kwh, monthly_fee,
       nominal_discount_pct,
       CAST(CASE WHEN k IS NULL OR k = 0 OR f IS NULL THEN NULL
                 ELSE CAST(sign(f * k) * ((2 * abs(f) + abs(k)) // (2 * abs(k))) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(15,2)) AS unit_price,
       CAST(CASE WHEN tt = 0 THEN 0
                 WHEN tt IS NULL OR f IS NULL OR k IS NULL OR k = 0 THEN NULL
                 WHEN 100 * f > k * tt THEN 0
                 ELSE CAST((20000 * (k * tt - 100 * f) + k * tt) // (2 * k * tt) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(15,2)) AS applied_discount_pct,
       received_kwh,
       CASE WHEN received_kwh > 0 THEN received_kwh - contracted_kwh ELSE 0 END AS gap_kwh,
       plan_id, tariff
FROM c
), cur AS (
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
), credited AS (
  SELECT plant_id, month_start, CAST(sum(received_kwh) AS BIGINT) AS credited_kwh
  FROM facts GROUP BY plant_id, month_start
), produced AS (
  SELECT p.plant_id, c.month_start, c.generated_kwh
  FROM cur c JOIN plants p ON p.generator = c.generator
)
SELECT coalesce(c.plant_id, g.plant_id) AS plant_id, coalesce(c.month_start, g.month_start) AS month_start,
       g.generated_kwh, c.credited_kwh,
       CASE WHEN g.generated_kwh <> 0 THEN CAST(c.credited_kwh AS DOUBLE) / CAST(g.generated_kwh AS DOUBLE) END
         AS credit_ratio
FROM credited c FULL JOIN produced g ON g.plant_id = c.plant_id AND g.month_start = c.month_start
