-- One row per set of equal records.
SELECT min(record_id) AS record_id, city, state, end_year, start_year, name, phone, software, sysop,
       count(*) AS copies, min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM board_records
GROUP BY ALL
