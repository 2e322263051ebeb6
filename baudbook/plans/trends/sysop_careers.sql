-- Each operator's phones, years in service and unbroken runs of them.
WITH service AS (
    SELECT person, phone, unnest(generate_series(first_year, last_year))::INTEGER AS y
    FROM {{record_persons}}
),
runs AS (SELECT *, y - dense_rank() OVER (PARTITION BY person ORDER BY y) AS run FROM service)
SELECT person, count(DISTINCT phone) AS phone_count, min(y) AS first_year, max(y) AS last_year,
       count(DISTINCT y)::INTEGER AS active_years, count(DISTINCT run)::INTEGER AS stints
FROM runs
GROUP BY person
