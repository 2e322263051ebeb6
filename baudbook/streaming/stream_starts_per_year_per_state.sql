-- Deliveries per start year and state.
SELECT start_year, state_code, count(*) AS starts
FROM {{distinct_deliveries}}
WHERE start_year IS NOT NULL AND state_code IS NOT NULL
GROUP BY ALL
