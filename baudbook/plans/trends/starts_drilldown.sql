-- Starts and distinct phones at six grains.
SELECT CASE grouping(start_year, state_code, area_code)
           WHEN 0 THEN 'year_area' WHEN 1 THEN 'year_state' WHEN 3 THEN 'year'
           WHEN 4 THEN 'area' WHEN 5 THEN 'state' ELSE 'total' END AS grain,
       start_year, state_code, area_code, count(*) AS starts, count(DISTINCT phone) AS phone_count
FROM {{located_records}}
WHERE start_year IS NOT NULL
GROUP BY ROLLUP (start_year), ROLLUP (state_code, area_code)
HAVING count(*) > 0
