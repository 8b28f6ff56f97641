-- Installation number of every subscriber: up to 99 characters after the
-- first '#', with any further '#' removed.
SELECT subscriber_id,
       composite_key,
       replace(substr(composite_key, instr(composite_key, '#') + 1, 99), '#', '') AS installation
FROM subscribers
