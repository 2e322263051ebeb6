-- The least record id that each record reaches through shared phones, or shared name and sysop.
WITH RECURSIVE records AS (SELECT * FROM {{interpreted_records}}),
anchors AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY phone) AS anchor
    FROM records
    WHERE regexp_full_match(phone, '\d{3}-\d{3}-\d{4}')
    UNION
    SELECT record_id, min(record_id) OVER (PARTITION BY name_key, sysop_key)
    FROM records
    WHERE name_key IS NOT NULL AND sysop_key IS NOT NULL
),
links AS (
    SELECT record_id, anchor AS peer FROM anchors UNION SELECT anchor, record_id FROM anchors
),
least_reached (record_id, cluster_id) USING KEY (record_id) AS (
    SELECT record_id, record_id FROM records
    UNION ALL
    SELECT peer, min(sender.cluster_id)
    FROM least_reached sender
    JOIN links USING (record_id)
    JOIN recurring.least_reached known ON known.record_id = peer
    WHERE sender.cluster_id < known.cluster_id
    GROUP BY peer
)
SELECT record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       min(first_year) OVER (PARTITION BY cluster_id) AS first_year
FROM least_reached JOIN records USING (record_id)
