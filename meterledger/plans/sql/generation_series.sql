-- Monthly series of plant 1's generator, as reported.
SELECT generator, strftime(reading_date, '%Y-%m') AS month_label,
       CAST(year(reading_date) AS INTEGER) AS reading_year, offpeak_text AS generated_kwh_text
FROM generation
WHERE generator IN (SELECT generator FROM plants WHERE plant_id = 1)
