-- Per plant and month, energy per installed kWp of the units in service on the month's last day.
WITH g AS (
  SELECT generator, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1)) AS o
  FROM generation
  QUALIFY row_number() OVER (PARTITION BY generator, date_trunc('month', reading_date)
                             ORDER BY loaded_at DESC, reading_date DESC, offpeak_text DESC NULLS LAST,
                                      peak_text DESC NULLS LAST) = 1
), kwh AS (
  SELECT generator, month_start,
         CASE WHEN regexp_full_match(o, '[+-]?') THEN 0::BIGINT
              WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS generated_kwh
  FROM g
)
SELECT p.plant_id, k.month_start, count(*) AS units, CAST(sum(k.generated_kwh) AS BIGINT) AS generated_kwh,
       CAST(sum(k.generated_kwh) AS DOUBLE) / nullif(any_value(p.capacity_kwp), 0) AS yield_kwh_per_kwp
FROM plants p CROSS JOIN kwh k
WHERE EXISTS (SELECT 1 FROM plant_units u
              WHERE u.plant_id = p.plant_id AND u.generator = k.generator AND u.installed_on <= last_day(k.month_start)
                AND coalesce(u.removed_on, DATE '9999-12-31') > last_day(k.month_start))
GROUP BY p.plant_id, k.month_start
