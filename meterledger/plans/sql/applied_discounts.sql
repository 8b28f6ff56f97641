-- Discount of each plan against each distinct tariff row of a utility it is billed under,
-- in exact integer arithmetic (basis points of a percent).
WITH pairs AS (
  SELECT DISTINCT s.plan_id, pl.utility_id
  FROM subscribers s JOIN plant_links l ON l.subscriber_id = s.subscriber_id
  JOIN plants pl ON pl.plant_id = l.plant_id
), t AS (SELECT DISTINCT utility_id, tariff_year, tariff_semester, tariff FROM tariffs)
SELECT x.plan_id, t.utility_id, t.tariff_year, t.tariff_semester, t.tariff,
       CAST(CASE WHEN tt = 0 THEN 0
                 WHEN tt IS NULL OR f IS NULL OR k IS NULL OR k = 0 THEN NULL
                 WHEN 100 * f > k * tt THEN 0
                 ELSE CAST((20000 * (k * tt - 100 * f) + k * tt) // (2 * k * tt) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(15,2)) AS applied_discount_pct
FROM (SELECT p.plan_id, p.utility_id, CAST(pn.monthly_fee * 100 AS BIGINT) AS f,
             CAST(pn.contracted_kwh AS BIGINT) AS k
      FROM pairs p JOIN plans pn ON pn.plan_id = p.plan_id) x
JOIN (SELECT *, CAST(tariff * 10000 AS BIGINT) AS tt FROM t) t ON t.utility_id = x.utility_id
