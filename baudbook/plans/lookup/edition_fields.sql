-- The unquoted CSV fields of each line of the edited lookup.
SELECT line_no, regexp_full_match(line, ' *') AS is_blank,
       list_transform(
           regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
           lambda field: regexp_replace(field, '^"(.*)"$', '\1')
       ) AS fields
FROM area_code_lines
