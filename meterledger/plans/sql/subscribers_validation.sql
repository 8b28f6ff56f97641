-- Problem codes of every subscriber record.
WITH s AS (
  SELECT *, replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation,
         regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits
  FROM subscribers
), shared AS (
  SELECT installation FROM s WHERE installation IS NOT NULL AND installation <> ''
  GROUP BY installation HAVING count(*) > 1
)
SELECT subscriber_id, installation, tax_digits,
       list_filter([
         CASE WHEN composite_key IS NULL THEN 'no_key' END,
         CASE WHEN installation = '' THEN 'empty_installation' END,
         CASE WHEN installation <> '' AND NOT regexp_full_match(installation, '[0-9]+') THEN 'not_digits' END,
         CASE WHEN installation IN (SELECT installation FROM shared) THEN 'shared_installation' END,
         CASE WHEN tax_digits IS NULL OR length(tax_digits) NOT IN (11, 14) THEN 'bad_tax_id' END,
         CASE WHEN plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM plans) THEN 'no_plan' END,
         CASE WHEN partner_id IS NULL OR partner_id NOT IN (SELECT partner_id FROM partners) THEN 'no_partner' END
       ], lambda x: x IS NOT NULL) AS problems
FROM s
