-- Readings loaded more than 60 days after their month ended.
SELECT installation, reading_date, loaded_at, source_file, days_late
FROM (
  SELECT installation, reading_date, loaded_at, source_file,
         CAST(date_diff('day', CAST(date_trunc('month', reading_date) + INTERVAL 1 MONTH AS DATE),
                        CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
  FROM readings
) WHERE days_late > 60
