-- Current-terms statement from 2023 on: current plan terms, overrides in the gap only.
-- Terms: the plan's latest version recorded in the reading's own month, per
-- term, else the current plan.  Money in exact integer cents / basis points.
WITH subs AS (
  SELECT subscriber_id, plan_id, partner_id, tax_id, subscriber_name,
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
  FROM readings WHERE reading_date >= DATE '2023-01-01'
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
  SELECT s.subscriber_id, s.tax_id, s.subscriber_name, l.plant_id, pl.plant_name, pl.utility_id, s.partner_id, pa.partner_name,
         r.month_start, r.reading_year, r.tariff_semester, r.reading_date, r.installation,
         p.contracted_kwh, p.monthly_fee, p.nominal_discount_pct, o.override_kwh,
         r.received_kwh, s.plan_id, t.tariff
  FROM r
  JOIN subs s ON s.installation = r.installation
  JOIN plans p ON p.plan_id = s.plan_id
  LEFT JOIN allowance_overrides o ON o.subscriber_id = s.subscriber_id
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
SELECT partner_name, reading_year,
       'Semestre_' || CAST(tariff_semester AS VARCHAR) || '_' || CAST(reading_year AS VARCHAR) AS semester_label,
       reading_date, installation, tax_id, subscriber_name, contracted_kwh, monthly_fee, nominal_discount_pct,
       CAST(CASE WHEN k IS NULL OR k = 0 OR f IS NULL THEN NULL
                 ELSE CAST(sign(f * k) * ((2 * abs(f) + abs(k)) // (2 * abs(k))) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(15,2)) AS unit_price,
       received_kwh,
       CASE WHEN received_kwh > 0 THEN received_kwh - coalesce(override_kwh, contracted_kwh) ELSE 0 END AS gap_kwh,
       plan_id, tariff
FROM c
