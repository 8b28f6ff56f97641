-- Installations claimed by two or more subscriber records.
WITH s AS (
  SELECT subscriber_id, status,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
)
SELECT installation, count(*) AS subscribers, list_sort(list(subscriber_id)) AS subscriber_ids,
       count(*) FILTER (WHERE status = 'ATIVO') AS active
FROM s WHERE installation IS NOT NULL AND installation <> ''
GROUP BY installation HAVING count(*) >= 2
