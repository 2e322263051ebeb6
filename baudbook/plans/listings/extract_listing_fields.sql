-- The fields that each line sets.
WITH settings AS (
    SELECT file_id, line_no, unnest(['phone', 'name', 'city', 'state', 'start_year', 'start_year',
                                     'end_year', 'software', 'sysop']) AS field_name,
           unnest([
               regexp_extract_all(line, '^.(\d{3}-\d{3}-\d{4}).*\| (.*)$', 1)[1],
               regexp_extract_all(line, '^.(\d{3}-\d{3}-\d{4}).*\| (.*)$', 2)[1],
               regexp_extract_all(line, '^.*\| (.*), ([A-Z]{2}) .*\(\d{4}(?:-\d{4})?\)$', 1)[1],
               regexp_extract_all(line, '^.*\| (.*), ([A-Z]{2}) .*\(\d{4}(?:-\d{4})?\)$', 2)[1],
               regexp_extract_all(line, '^.*\((\d{4})\)$', 1)[1],
               regexp_extract_all(line, '^.*\((\d{4})-(\d{4})\)$', 1)[1],
               regexp_extract_all(line, '^.*\((\d{4})-(\d{4})\)$', 2)[1],
               regexp_extract_all(line, '^.*SOFTWARE \| (.*)$', 1)[1],
               regexp_extract_all(line, '^.*SYSOP \| (.*)$', 1)[1]
           ]) AS text
    FROM listing_lines
    WHERE NOT regexp_matches(line, '[\r\n\x{85}\x{2028}\x{2029}]')
)
SELECT file_id, line_no, field_name,
       regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS field_value
FROM settings
WHERE text IS NOT NULL
