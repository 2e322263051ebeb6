-- The states reported in area 512 and by records without a phone.
SELECT left(phone, 3) AS area_code, state, count(*) AS record_count
FROM board_records
WHERE phone IS NULL OR phone LIKE '512%'
GROUP BY ALL
