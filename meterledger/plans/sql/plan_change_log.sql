-- Each plan version with a previous version, the terms before and after, and how many changed.
WITH v AS (
  SELECT plan_id, changed_at, contracted_kwh, monthly_fee, nominal_discount_pct,
         row_number() OVER (PARTITION BY plan_id, changed_at
                            ORDER BY contracted_kwh DESC NULLS LAST, monthly_fee DESC NULLS LAST,
                                     nominal_discount_pct DESC NULLS LAST) AS rn
  FROM plan_history
), l AS (
  SELECT plan_id, changed_at,
         lag(changed_at) OVER w AS previous_changed_at,
         lag(contracted_kwh) OVER w AS kwh_before, contracted_kwh AS kwh_after,
         lag(monthly_fee) OVER w AS fee_before, monthly_fee AS fee_after,
         lag(nominal_discount_pct) OVER w AS pct_before, nominal_discount_pct AS pct_after
  FROM v WHERE rn = 1
  WINDOW w AS (PARTITION BY plan_id ORDER BY changed_at)
)
SELECT plan_id, changed_at, previous_changed_at, kwh_before, kwh_after, fee_before, fee_after,
       pct_before, pct_after,
       CAST((kwh_before IS DISTINCT FROM kwh_after)::INT + (fee_before IS DISTINCT FROM fee_after)::INT
            + (pct_before IS DISTINCT FROM pct_after)::INT AS INTEGER) AS changed_terms
FROM l WHERE previous_changed_at IS NOT NULL
