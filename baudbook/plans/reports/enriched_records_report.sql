-- Every matched record with its area code, duration and state.
SELECT record_id, area_code, city, state, end_year, start_year, name, phone, software, sysop,
       duration, state_code
FROM {{located_records}}
