-- Largest-remainder shares of each plant's energy, in steps of 0.000001 percent.
WITH members AS (
  SELECT DISTINCT s.subscriber_id, replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation,
         p.contracted_kwh, x.plant_id, x.utility_id
  FROM subscribers s JOIN plans p ON p.plan_id = s.plan_id AND p.contracted_kwh > 0
  JOIN plant_links l ON l.subscriber_id = s.subscriber_id JOIN plants x ON x.plant_id = l.plant_id
  WHERE s.signed_on <= DATE '2025-12-31' AND (s.cancelled_on IS NULL OR s.cancelled_on > DATE '2025-12-31')
), allowances AS (
  SELECT plant_id, utility_id, installation, sum(contracted_kwh)::HUGEINT AS kwh
  FROM members WHERE installation <> '' GROUP BY ALL
), cut AS (
  SELECT *, sum(kwh) OVER (PARTITION BY plant_id)::HUGEINT AS total FROM allowances
), ranked AS (
  SELECT *, kwh * 100000000 // total AS steps,
         row_number() OVER (PARTITION BY plant_id ORDER BY kwh * 100000000 % total DESC, installation) AS position
  FROM cut
)
SELECT plant_id, utility_id, installation, kwh::BIGINT AS contracted_kwh,
       ((steps + CASE WHEN position <= 100000000 - sum(steps) OVER (PARTITION BY plant_id) THEN 1 ELSE 0 END)::DECIMAL(18,0)
        * 0.000001)::DECIMAL(9,6) AS share_pct
FROM ranked
