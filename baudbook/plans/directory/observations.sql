-- Collected and delivered records that have a phone, numbered per phone from the newest.
WITH combined AS (
    SELECT * RENAME (record_id AS source_id), false AS from_feed FROM board_records
    UNION ALL BY NAME
    SELECT * RENAME (delivery_id AS source_id), true AS from_feed FROM record_feed
)
SELECT *, row_number() OVER (
           PARTITION BY phone ORDER BY collected_at DESC, from_feed DESC, source_id DESC) AS age
FROM combined
WHERE phone <> ''
