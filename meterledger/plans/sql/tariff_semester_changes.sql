-- Each distinct tariff row with the previous half-year's tariff when that half-year has one distinct value.
WITH t AS (SELECT DISTINCT utility_id, tariff_year, tariff_semester, tariff FROM tariffs),
prev AS (
  SELECT utility_id, tariff_year * 2 + tariff_semester AS half, max(tariff) AS previous_tariff
  FROM t GROUP BY utility_id, tariff_year, tariff_semester
  HAVING count(DISTINCT coalesce(CAST(tariff AS VARCHAR), 'null')) = 1
)
SELECT t.utility_id, t.tariff_year, t.tariff_semester, t.tariff, p.previous_tariff,
       CASE WHEN p.previous_tariff <> 0
            THEN CAST(100 * (t.tariff - p.previous_tariff) AS DOUBLE) / CAST(p.previous_tariff AS DOUBLE) END
         AS change_pct
FROM t LEFT JOIN prev p ON p.utility_id = t.utility_id
                      AND p.half = t.tariff_year * 2 + t.tariff_semester - 1
