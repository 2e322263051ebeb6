-- Lines, records and distinct phones per file.
SELECT file_id, line_count, count(phone) AS record_count, count(DISTINCT phone) AS phone_count
FROM (SELECT file_id, count(*) AS line_count FROM listing_lines GROUP BY file_id)
LEFT JOIN {{parse_listings}} USING (file_id)
GROUP BY ALL
