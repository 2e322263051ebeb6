-- Records per start year, as written, and state.
SELECT start_year, state_code, count(*) AS starts
FROM {{located_records}}
WHERE start_year IS NOT NULL
GROUP BY ALL
