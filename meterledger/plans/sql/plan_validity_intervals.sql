-- Validity interval of each plan version (distinct plan and timestamp).
WITH v AS (
  SELECT plan_id, changed_at, contracted_kwh, monthly_fee, nominal_discount_pct,
         count(DISTINCT (contracted_kwh, monthly_fee, nominal_discount_pct))
           OVER (PARTITION BY plan_id, changed_at) AS tied_rows,
         row_number() OVER (PARTITION BY plan_id, changed_at
                            ORDER BY contracted_kwh DESC NULLS LAST, monthly_fee DESC NULLS LAST,
                                     nominal_discount_pct DESC NULLS LAST) AS rn
  FROM plan_history
)
SELECT plan_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY plan_id ORDER BY changed_at) AS valid_to,
       contracted_kwh, monthly_fee, nominal_discount_pct,
       lead(changed_at) OVER (PARTITION BY plan_id ORDER BY changed_at) IS NULL AS is_current,
       tied_rows
FROM v WHERE rn = 1
