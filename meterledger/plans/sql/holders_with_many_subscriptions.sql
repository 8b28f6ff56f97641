-- Tax holders with two or more subscriptions.
WITH s AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits, status,
         lower(regexp_replace(trim(subscriber_name), ' {2,}', ' ', 'g')) AS name,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
)
SELECT tax_digits, count(*) AS subscriptions, count(DISTINCT installation) AS installations,
       count(*) FILTER (WHERE status = 'ATIVO') AS active, count(DISTINCT name) AS names
FROM s WHERE tax_digits IS NOT NULL AND tax_digits <> ''
GROUP BY tax_digits HAVING count(*) >= 2
