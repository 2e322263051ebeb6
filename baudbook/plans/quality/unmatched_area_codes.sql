-- Records and starts per area code that the lookup lacks.
SELECT area_code, count(*) AS record_count, count(start_year) AS lost_starts
FROM {{interpreted_records}}
WHERE state_code IS NULL
GROUP BY area_code
