-- The first two fields of each line that is not blank.
SELECT nullif(fields[1], '') AS area_code, nullif(fields[2], '') AS state_code
FROM {{edition_fields}}
WHERE NOT is_blank
