-- Last recorded version of each plan in each calendar month.
SELECT plan_id, month_start, changed_at, contracted_kwh, monthly_fee, nominal_discount_pct
FROM (
  SELECT plan_id, CAST(date_trunc('month', changed_at) AS DATE) AS month_start, changed_at,
         contracted_kwh, monthly_fee, nominal_discount_pct,
         row_number() OVER (PARTITION BY plan_id, date_trunc('month', changed_at)
                            ORDER BY changed_at DESC, contracted_kwh DESC NULLS LAST,
                                     monthly_fee DESC NULLS LAST, nominal_discount_pct DESC NULLS LAST) AS rn
  FROM plan_history
) WHERE rn = 1
