-- The latest non-null value of each field, per phone and folded name.
SELECT phone, name_key,
       arg_max(city, (collected_at, record_id)) AS city,
       arg_max(state, (collected_at, record_id)) AS state,
       arg_max(end_year, (collected_at, record_id)) AS end_year,
       arg_max(start_year, (collected_at, record_id)) AS start_year,
       arg_max(name, (collected_at, record_id)) AS name,
       arg_max(software, (collected_at, record_id)) AS software,
       arg_max(sysop, (collected_at, record_id)) AS sysop,
       count(*) AS record_count
FROM {{interpreted_records}}
WHERE phone <> '' AND name_key IS NOT NULL
GROUP BY phone, name_key
