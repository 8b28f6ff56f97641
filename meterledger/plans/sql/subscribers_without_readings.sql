-- Subscribers whose installation is null or receives no reading.
WITH s AS (
  SELECT subscriber_id, status, signed_on,
         replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
  FROM subscribers
)
SELECT subscriber_id, installation, status, signed_on
FROM s
WHERE installation IS NULL OR installation NOT IN (SELECT installation FROM readings)
