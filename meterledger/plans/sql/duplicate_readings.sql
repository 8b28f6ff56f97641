-- Installation-months reported more than once.
SELECT installation, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
       count(*) AS row_count,
       count(DISTINCT (installation, reading_date, offpeak_text, peak_text, loaded_at, source_file)) AS distinct_rows,
       count(DISTINCT (offpeak_text, peak_text)) AS distinct_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM readings
GROUP BY installation, date_trunc('month', reading_date)
HAVING count(*) > 1
