-- Boards opened, closed and running in every year.
WITH spans AS (SELECT first_year, last_year FROM {{dated_records}}),
calendar AS (
    SELECT unnest(generate_series(min(first_year), max(last_year)))::INTEGER AS y FROM spans
)
SELECT y AS calendar_year, count(*) FILTER (first_year = y) AS opened,
       count(*) FILTER (last_year = y) AS closed, count(*) FILTER (last_year >= y) AS running,
       count(*) AS opened_so_far
FROM calendar JOIN spans ON first_year <= y
GROUP BY y
