-- The located records that have a valid start.
SELECT * FROM {{located_records}} WHERE first_year IS NOT NULL
