-- Records per start year, as written.
SELECT start_year, count(*) AS starts
FROM {{located_records}}
WHERE start_year IS NOT NULL
GROUP BY ALL
