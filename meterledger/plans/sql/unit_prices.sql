-- Fee per contracted kWh, rounded half away from zero to 2 places, computed
-- in integer cents so no floating point division is involved.
SELECT plan_id, contracted_kwh, monthly_fee,
       CAST(CASE WHEN contracted_kwh IS NULL OR contracted_kwh = 0 OR monthly_fee IS NULL THEN NULL
                 ELSE CAST(sign(CAST(monthly_fee * 100 AS BIGINT) * contracted_kwh)
                           * ((2 * abs(CAST(monthly_fee * 100 AS BIGINT)) + abs(contracted_kwh))
                              // (2 * abs(contracted_kwh))) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(15,2)) AS unit_price
FROM plans
