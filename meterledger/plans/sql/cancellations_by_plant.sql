-- Per plant and month (2022-01 to 2025-12): cancellations in the month and subscribers active at its start.
WITH links AS (
  SELECT DISTINCT l.subscriber_id, l.plant_id FROM plant_links l WHERE l.plant_id IN (SELECT plant_id FROM plants)
), months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
), grid AS (
  SELECT l.plant_id, m.month_start,
         count(DISTINCT l.subscriber_id) FILTER (
           WHERE s.status = 'CANCELADO' AND date_trunc('month', s.cancelled_on) = m.month_start) AS cancelled,
         count(DISTINCT l.subscriber_id) FILTER (
           WHERE s.signed_on < m.month_start AND (s.cancelled_on IS NULL OR s.cancelled_on >= m.month_start))
           AS active_at_start
  FROM links l JOIN subscribers s ON s.subscriber_id = l.subscriber_id CROSS JOIN months m
  GROUP BY l.plant_id, m.month_start
)
SELECT plant_id, month_start, cancelled, active_at_start FROM grid WHERE cancelled <> 0 OR active_at_start <> 0
