-- Per reading month: rows, lower median and maximum lateness in days, late rows.
WITH d AS (
  SELECT CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         CAST(date_diff('day', CAST(date_trunc('month', reading_date) + INTERVAL 1 MONTH AS DATE),
                        CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
  FROM readings
)
SELECT month_start, count(*) AS row_count,
       CAST(quantile_disc(days_late, 0.5) AS INTEGER) AS median_days,
       max(days_late) AS max_days, count(*) FILTER (WHERE days_late > 60) AS late_rows
FROM d GROUP BY month_start
