-- Fees beyond the utility tariff less the advertised discount, per subscriber and year.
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
), months AS (
  SELECT subscriber_id, reading_year, month_start, max(contracted_kwh) AS kwh, max(monthly_fee) AS fee,
         max(nominal_discount_pct) AS pct, max(tariff) AS tariff
  FROM j GROUP BY ALL
), refunds AS (
  SELECT subscriber_id, reading_year,
         -- in millionths, so that the product of allowance, tariff and percentage is a whole number
         greatest(CAST(fee * 100 AS HUGEINT) * 1000000
                  - CAST(kwh AS HUGEINT) * CAST(tariff * 10000 AS HUGEINT) * CAST((100 - pct) * 100 AS HUGEINT), 0) AS excess
  FROM months WHERE kwh <> 0 AND tariff <> 0 AND fee IS NOT NULL AND pct IS NOT NULL
), cents AS (
  SELECT subscriber_id, reading_year, (excess + 500000) // 1000000 AS refund FROM refunds
)
SELECT subscriber_id, reading_year, count(*) AS months, count(*) FILTER (refund > 0) AS refund_months,
       CAST(sum(refund) * 0.01 AS DECIMAL(25,2)) AS refund
FROM cents GROUP BY ALL HAVING sum(refund) > 0
