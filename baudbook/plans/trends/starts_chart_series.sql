-- Each state's starts along the common axis of years.
WITH dated AS (SELECT * FROM {{dated_records}}),
states AS (
    SELECT state_code, count(first_year) AS total_starts, histogram(first_year) AS by_year,
           (SELECT coalesce(list(DISTINCT first_year ORDER BY first_year), []) FROM dated) AS axis
    FROM (SELECT DISTINCT state_code FROM area_codes) LEFT JOIN dated USING (state_code)
    GROUP BY state_code
)
SELECT state_code, axis AS axis_years,
       list_transform(axis, lambda y: coalesce(by_year[y], 0)::BIGINT) AS starts, total_starts
FROM states
