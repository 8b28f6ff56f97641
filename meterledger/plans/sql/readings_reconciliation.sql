-- Every reading from 2022 on with the statement rows it gives, and the first step that leaves it without any.
WITH kwh AS (
  SELECT r.*, row_number() OVER () AS reading_no,
         trim(split_part(replace(coalesce(offpeak_text, '0'), '.', ''), ',', 1), ' ') AS o,
         trim(split_part(replace(coalesce(peak_text, '0'), '.', ''), ',', 1), ' ') AS p
  FROM readings r WHERE reading_date >= DATE '2022-01-01'
), parsed AS (
  SELECT reading_no, installation, reading_date,
         CASE WHEN regexp_full_match(o, '[+-]?') THEN 0 WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END
         + CASE WHEN regexp_full_match(p, '[+-]?') THEN 0 WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS received_kwh
  FROM kwh
), subs AS (
  SELECT *, replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation FROM subscribers
), steps AS (
  SELECT reading_no, any_value(date_trunc('month', r.reading_date)::DATE) AS month_start, any_value(received_kwh) AS received_kwh,
         count(s.subscriber_id) AS subscribers, count(p.plan_id) AS plans,
         count(CASE WHEN p.plan_id IS NOT NULL THEN pl.plant_id END) AS plants,
         count(CASE WHEN p.plan_id IS NOT NULL AND pl.plant_id IS NOT NULL THEN a.partner_id END) AS partners,
         count(CASE WHEN p.plan_id IS NOT NULL AND pl.plant_id IS NOT NULL AND a.partner_id IS NOT NULL THEN t.utility_id END) AS statement_rows
  FROM parsed r
  LEFT JOIN subs s ON s.installation = r.installation
  LEFT JOIN plans p ON p.plan_id = s.plan_id
  LEFT JOIN (SELECT l.subscriber_id, x.plant_id, x.utility_id FROM plant_links l JOIN plants x USING (plant_id)) pl
    ON pl.subscriber_id = s.subscriber_id
  LEFT JOIN partners a ON a.partner_id = s.partner_id
  LEFT JOIN tariffs t ON t.utility_id = pl.utility_id AND t.tariff_year = year(r.reading_date)
    AND t.tariff_semester = CASE WHEN month(r.reading_date) <= 6 THEN 1 ELSE 2 END
  GROUP BY reading_no
)
SELECT month_start,
       CASE WHEN subscribers = 0 THEN 'no_subscriber' WHEN plans = 0 THEN 'no_plan' WHEN plants = 0 THEN 'no_plant'
            WHEN partners = 0 THEN 'no_partner' WHEN statement_rows = 0 THEN 'no_tariff' ELSE 'on_statement' END AS outcome,
       count(*) AS reading_rows, count(*) - count(received_kwh) AS invalid_rows, sum(received_kwh)::BIGINT AS received_kwh,
       sum(statement_rows)::BIGINT AS statement_rows,
       sum(CASE WHEN statement_rows > 0 THEN received_kwh * statement_rows END)::BIGINT AS statement_kwh
FROM steps GROUP BY ALL
