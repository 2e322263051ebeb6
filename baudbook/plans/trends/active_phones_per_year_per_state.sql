-- Distinct phones in service, and newly in service, per state and year.
WITH service AS (
    SELECT DISTINCT state_code, phone, unnest(generate_series(first_year, last_year))::INTEGER AS y
    FROM {{dated_records}}
)
SELECT own.state_code, own.y AS calendar_year, count(*) AS active_phones,
       count(*) - count(earlier.y) AS new_phones
FROM service own LEFT JOIN service earlier ON earlier.phone = own.phone AND earlier.y = own.y - 1
GROUP BY ALL
