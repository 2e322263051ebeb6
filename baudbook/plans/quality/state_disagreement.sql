-- Reported states against implied states.
SELECT state_code, state, count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS state_share,
       state = state_code AS agrees
FROM {{located_records}}
WHERE state IS NOT NULL
GROUP BY state_code, state
