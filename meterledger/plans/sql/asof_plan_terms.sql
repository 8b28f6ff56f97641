-- Terms in force at each reading month: the latest version recorded before
-- the next month starts, ties broken as for month versions, per term falling
-- back to the current plan; compared with the month-only rule.
WITH subs AS (
  SELECT subscriber_id, plan_id,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), rows AS (
  SELECT row_number() OVER () AS row_id, s.subscriber_id, r.installation, r.reading_date, s.plan_id,
         CAST(date_trunc('month', r.reading_date) AS DATE) AS month_start,
         p.contracted_kwh AS p_kwh, p.monthly_fee AS p_fee, p.nominal_discount_pct AS p_pct
  FROM readings r JOIN subs s ON s.installation = r.installation JOIN plans p ON p.plan_id = s.plan_id
), in_force AS (
  SELECT * FROM (
    SELECT x.row_id, h.changed_at, h.contracted_kwh, h.monthly_fee, h.nominal_discount_pct,
           row_number() OVER (PARTITION BY x.row_id
                              ORDER BY h.changed_at DESC, h.contracted_kwh DESC NULLS LAST,
                                       h.monthly_fee DESC NULLS LAST, h.nominal_discount_pct DESC NULLS LAST) AS rn
    FROM rows x JOIN plan_history h
      ON h.plan_id = x.plan_id AND h.changed_at < CAST(x.month_start + INTERVAL 1 MONTH AS TIMESTAMP))
  WHERE rn = 1
), same AS (
  SELECT * FROM (
    SELECT x.row_id, h.contracted_kwh, h.monthly_fee, h.nominal_discount_pct,
           row_number() OVER (PARTITION BY x.row_id
                              ORDER BY h.changed_at DESC, h.contracted_kwh DESC NULLS LAST,
                                       h.monthly_fee DESC NULLS LAST, h.nominal_discount_pct DESC NULLS LAST) AS rn
    FROM rows x JOIN plan_history h
      ON h.plan_id = x.plan_id AND CAST(date_trunc('month', h.changed_at) AS DATE) = x.month_start)
  WHERE rn = 1
)
SELECT x.subscriber_id, x.installation, x.reading_date, x.plan_id,
       coalesce(a.contracted_kwh, x.p_kwh) AS contracted_kwh,
       coalesce(a.monthly_fee, x.p_fee) AS monthly_fee,
       coalesce(a.nominal_discount_pct, x.p_pct) AS nominal_discount_pct,
       a.changed_at AS version_changed_at,
       (coalesce(a.contracted_kwh, x.p_kwh) IS NOT DISTINCT FROM coalesce(m.contracted_kwh, x.p_kwh))
   AND (coalesce(a.monthly_fee, x.p_fee) IS NOT DISTINCT FROM coalesce(m.monthly_fee, x.p_fee))
   AND (coalesce(a.nominal_discount_pct, x.p_pct) IS NOT DISTINCT FROM coalesce(m.nominal_discount_pct, x.p_pct))
       AS matches_month_rule
FROM rows x LEFT JOIN in_force a ON a.row_id = x.row_id LEFT JOIN same m ON m.row_id = x.row_id
