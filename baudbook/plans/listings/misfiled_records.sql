-- Records in the file of another area code.
WITH files AS (
    SELECT file_id, regexp_extract(url, '/([0-9]{1,3})\.txt$', 1) AS file_key FROM downloads
)
SELECT file_id, close_line, phone, file_key,
       by_file.state_code AS file_state, by_phone.state_code AS phone_state
FROM {{parse_listings}}
JOIN files USING (file_id)
LEFT JOIN area_codes by_file ON by_file.area_code = file_key
LEFT JOIN area_codes by_phone ON by_phone.area_code = left(phone, 3)
WHERE file_key <> '' AND file_key <> left(phone, 3)
