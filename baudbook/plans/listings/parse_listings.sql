-- One record per closed block that has a phone; the last setting of a field wins.
SELECT file_id, close_line,
       arg_max(field_value, line_no) FILTER (field_name = 'city') AS city,
       arg_max(field_value, line_no) FILTER (field_name = 'state') AS state,
       arg_max(field_value, line_no) FILTER (field_name = 'end_year') AS end_year,
       arg_max(field_value, line_no) FILTER (field_name = 'start_year') AS start_year,
       arg_max(field_value, line_no) FILTER (field_name = 'name') AS name,
       arg_max(field_value, line_no) FILTER (field_name = 'phone') AS phone,
       arg_max(field_value, line_no) FILTER (field_name = 'software') AS software,
       arg_max(field_value, line_no) FILTER (field_name = 'sysop') AS sysop
FROM {{block_lines}} JOIN {{extract_listing_fields}} USING (file_id, line_no)
WHERE close_line IS NOT NULL
GROUP BY file_id, close_line
HAVING phone IS NOT NULL
