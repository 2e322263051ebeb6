-- Starts per year and state among the newest records.
SELECT start_year, state_code, count(*) AS starts
FROM {{observations}} JOIN area_codes ON area_code = left(phone, 3)
WHERE age = 1 AND start_year IS NOT NULL
GROUP BY ALL
