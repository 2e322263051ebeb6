-- Every record with its folded texts, valid years, span, duration and, if known, its state.
WITH cleaned AS (
    SELECT *, substring(phone, 1, 3) AS area_code,
           nullif(lower(regexp_replace(city, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS city_key,
           nullif(lower(regexp_replace(name, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS name_key,
           nullif(lower(regexp_replace(sysop, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS sysop_key,
           nullif(lower(regexp_replace(software, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS release,
           CASE WHEN regexp_full_match(start_year, '\d{4}')
                THEN try_cast(start_year AS INTEGER) END AS first_year,
           CASE WHEN regexp_full_match(end_year, '\d{4}')
                THEN try_cast(end_year AS INTEGER) END AS valid_end,
           try_cast(regexp_extract(start_year, '^[\s\v]*([+-]?\d{1,9})[\s\v]*$', 1) AS INTEGER)
               AS start_number,
           try_cast(regexp_extract(end_year, '^[\s\v]*([+-]?\d{1,9})[\s\v]*$', 1) AS INTEGER)
               AS end_number
    FROM board_records
)
SELECT *, regexp_replace(release, ' v?[0-9]+(\.[0-9]+)*$', '') AS product,
       CASE WHEN valid_end > first_year THEN valid_end ELSE first_year END AS last_year,
       CASE WHEN end_number IS NULL THEN 1 ELSE end_number - start_number END AS duration
FROM cleaned LEFT JOIN area_codes USING (area_code)
