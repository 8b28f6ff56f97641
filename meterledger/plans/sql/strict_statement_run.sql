-- Statement rows from 2023 on with invalid kWh text, or a zero allowance while a fee is due.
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
  SELECT installation, reading_date, offpeak_text, peak_text, source_file,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1)) AS p
  FROM readings WHERE reading_date >= DATE '2023-01-01'
), r AS (
  SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         NOT (regexp_full_match(o, '[+-]?') OR (regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS BIGINT) IS NOT NULL)) AS bad_offpeak,
         NOT (regexp_full_match(p, '[+-]?') OR (regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS bad_peak
  FROM w
), j AS (
  SELECT s.subscriber_id, l.plant_id, s.plan_id, r.installation, r.reading_date, r.offpeak_text, r.peak_text, r.source_file,
         coalesce(h.contracted_kwh, p.contracted_kwh) AS contracted_kwh,
         list_filter([CASE WHEN r.bad_offpeak THEN 'offpeak_text' END, CASE WHEN r.bad_peak THEN 'peak_text' END,
                      CASE WHEN coalesce(h.contracted_kwh, p.contracted_kwh) = 0
                            AND coalesce(h.monthly_fee, p.monthly_fee) IS NOT NULL THEN 'contracted_kwh' END],
                     lambda x: x IS NOT NULL) AS faults
  FROM r
  JOIN subs s ON s.installation = r.installation
  JOIN plans p ON p.plan_id = s.plan_id
  LEFT JOIN hist h ON h.plan_id = p.plan_id AND h.month_start = r.month_start
  JOIN plant_links l ON l.subscriber_id = s.subscriber_id
  JOIN plants pl ON pl.plant_id = l.plant_id
  JOIN partners pa ON pa.partner_id = s.partner_id
  JOIN tariffs t ON t.utility_id = pl.utility_id AND t.tariff_year = year(r.reading_date)
                AND t.tariff_semester = CASE WHEN month(r.reading_date) <= 6 THEN 1 ELSE 2 END
)
SELECT * FROM j WHERE len(faults) > 0
