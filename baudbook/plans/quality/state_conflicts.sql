-- Area codes with several reported states.
SELECT left(phone, 3) AS area_code, count(DISTINCT state) AS state_count,
       list(DISTINCT state ORDER BY state) AS states, count(*) AS record_count
FROM board_records
WHERE phone IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
HAVING state_count > 1
