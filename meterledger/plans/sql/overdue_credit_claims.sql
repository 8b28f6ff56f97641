-- Installation-months never reported, more than 60 days after the month ended, as of 2026-03-31.
WITH subs AS (
  SELECT subscriber_id, signed_on, cancelled_on,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
), months AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_start
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) t(m)
)
SELECT DISTINCT p.plant_id, p.utility_id, s.installation, m.month_start,
       CAST(date_diff('day', m.next_start, DATE '2026-03-31') AS INTEGER) AS days_overdue,
       s.installation IN (SELECT installation FROM readings) AS ever_reported
FROM subs s
JOIN months m ON m.month_start > s.signed_on AND (s.cancelled_on IS NULL OR last_day(m.month_start) < s.cancelled_on)
JOIN plant_links l ON l.subscriber_id = s.subscriber_id
JOIN plants p ON p.plant_id = l.plant_id
WHERE s.installation <> '' AND date_diff('day', m.next_start, DATE '2026-03-31') > 60
  AND NOT EXISTS (SELECT 1 FROM readings r
                  WHERE r.installation = s.installation AND date_trunc('month', r.reading_date) = m.month_start)
