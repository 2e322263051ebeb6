-- The first fault of each line.
SELECT line_id,
       CASE WHEN is_blank THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(phone, '') = '' THEN 'no_phone'
            WHEN NOT regexp_full_match(phone, '\d{3}-\d{3}-\d{4}') THEN 'bad_phone'
            WHEN left(phone, 3) NOT IN (SELECT area_code FROM area_codes) THEN 'unknown_area'
            WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN NOT regexp_full_match(start_year, '\d{4}')
                 OR NOT regexp_full_match(end_year, '\d{4}') THEN 'bad_year'
            WHEN start_year IS NULL AND end_year IS NOT NULL THEN 'end_without_start'
            WHEN end_year < start_year THEN 'end_before_start'
            ELSE 'ok' END AS verdict
FROM {{json_records}}
