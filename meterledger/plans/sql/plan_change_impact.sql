-- Effect of each plan change on the subscriber-months until the plan's next version: as meant and as billed.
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
), versions AS (
  SELECT plan_id, changed_at, contracted_kwh, monthly_fee FROM plan_history
  QUALIFY row_number() OVER (PARTITION BY plan_id, changed_at
                             ORDER BY contracted_kwh DESC NULLS LAST, monthly_fee DESC NULLS LAST,
                                      nominal_discount_pct DESC NULLS LAST) = 1
), changes AS (
  SELECT plan_id, changed_at, lag(changed_at) OVER w AS previous, lead(changed_at) OVER w AS next,
         lag(contracted_kwh) OVER w AS kwh_before, contracted_kwh AS kwh_after,
         lag(monthly_fee) OVER w AS fee_before, monthly_fee AS fee_after
  FROM versions WINDOW w AS (PARTITION BY plan_id ORDER BY changed_at)
), billed AS (
  SELECT DISTINCT plan_id, subscriber_id, month_start, contracted_kwh, monthly_fee FROM j
)
SELECT v.plan_id, v.changed_at, count(b.subscriber_id) AS subscriber_months,
       CAST(count(b.subscriber_id) * (v.fee_after - v.fee_before) AS DECIMAL(25,2)) AS fee_effect,
       CAST(count(b.subscriber_id) * (v.kwh_after - v.kwh_before) AS BIGINT) AS kwh_effect,
       CAST(sum(b.monthly_fee - v.fee_before) AS DECIMAL(25,2)) AS billed_fee_effect,
       CAST(sum(b.contracted_kwh - v.kwh_before) AS BIGINT) AS billed_kwh_effect
FROM changes v
LEFT JOIN billed b ON b.plan_id = v.plan_id AND b.month_start > date_trunc('month', v.changed_at)
                  AND b.month_start < coalesce(date_trunc('month', v.next), DATE '9999-01-01')
WHERE v.previous IS NOT NULL
GROUP BY v.plan_id, v.changed_at, v.fee_before, v.fee_after, v.kwh_before, v.kwh_after
