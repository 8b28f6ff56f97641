-- Statement rows lost for lack of a tariff for the utility's half-year.
WITH subs AS (
  SELECT subscriber_id, plan_id, partner_id,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), rows AS (
  SELECT s.subscriber_id, pl.utility_id, CAST(year(r.reading_date) AS INTEGER) AS reading_year,
         CAST(CASE WHEN month(r.reading_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS tariff_semester
  FROM readings r
  JOIN subs s ON s.installation = r.installation
  JOIN plans p ON p.plan_id = s.plan_id
  JOIN plant_links l ON l.subscriber_id = s.subscriber_id
  JOIN plants pl ON pl.plant_id = l.plant_id
  JOIN partners pa ON pa.partner_id = s.partner_id
)
SELECT utility_id, reading_year, tariff_semester, count(*) AS lost_rows,
       count(DISTINCT subscriber_id) AS subscribers
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM tariffs t WHERE t.utility_id = r.utility_id
                  AND t.tariff_year = r.reading_year AND t.tariff_semester = r.tariff_semester)
GROUP BY utility_id, reading_year, tariff_semester
