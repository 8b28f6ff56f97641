-- Terms applied to each reading: the month's latest version per term, else the current plan.
WITH subs AS (
  SELECT subscriber_id, plan_id,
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
)
SELECT s.subscriber_id, r.installation, r.reading_date, s.plan_id,
       coalesce(h.contracted_kwh, p.contracted_kwh) AS contracted_kwh,
       coalesce(h.monthly_fee, p.monthly_fee) AS monthly_fee,
       coalesce(h.nominal_discount_pct, p.nominal_discount_pct) AS nominal_discount_pct,
       h.plan_id IS NOT NULL AS from_history
FROM readings r
JOIN subs s ON s.installation = r.installation
JOIN plans p ON p.plan_id = s.plan_id
LEFT JOIN hist h ON h.plan_id = s.plan_id AND h.month_start = CAST(date_trunc('month', r.reading_date) AS DATE)
