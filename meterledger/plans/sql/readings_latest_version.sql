-- One current reading per installation and month: greatest by load time,
-- then the other columns, nulls lowest.
SELECT installation, month_start, reading_date, offpeak_text, peak_text, loaded_at, source_file, versions
FROM (
  SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
         count(*) OVER (PARTITION BY installation, date_trunc('month', reading_date)) AS versions,
         row_number() OVER (PARTITION BY installation, date_trunc('month', reading_date)
                            ORDER BY loaded_at DESC NULLS LAST, reading_date DESC NULLS LAST,
                                     offpeak_text DESC NULLS LAST, peak_text DESC NULLS LAST,
                                     source_file DESC NULLS LAST) AS rn
  FROM readings
) WHERE rn = 1
