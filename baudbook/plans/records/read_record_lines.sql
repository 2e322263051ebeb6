-- One record per line that is not blank.
SELECT city, state, end_year, start_year, name, phone, software, sysop, stated_duration AS duration
FROM {{json_records}}
WHERE NOT is_blank
