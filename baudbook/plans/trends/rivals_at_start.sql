-- The other phones' records of the area that ran, or opened, in a record's start year.
WITH spans AS (SELECT * FROM {{dated_records}})
SELECT own.record_id, own.area_code, own.first_year AS calendar_year,
       count(*) FILTER (rival.first_year < own.first_year) AS older_rivals,
       count(*) FILTER (rival.first_year = own.first_year) AS new_rivals
FROM spans own
LEFT JOIN spans rival
    ON rival.area_code = own.area_code AND rival.phone <> own.phone
       AND own.first_year BETWEEN rival.first_year AND rival.last_year
GROUP BY ALL
