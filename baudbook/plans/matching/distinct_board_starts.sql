-- Records and clusters per start year, where stand-in numbers and placeholders link nothing.
WITH board_records AS (
    SELECT * REPLACE (CASE WHEN NOT ends_with(phone, '-000-0000') THEN phone END AS phone,
                      CASE WHEN sysop NOT IN {{placeholder_sysops}} THEN sysop END AS sysop)
    FROM main.board_records
),
boards AS (
    SELECT first_year, count(DISTINCT cluster_id) AS n FROM {{board_identity_clusters}} GROUP BY ALL
)
SELECT first_year AS calendar_year, count(*) AS record_starts, coalesce(max(n), 0) AS board_starts
FROM {{interpreted_records}} LEFT JOIN boards USING (first_year)
WHERE first_year IS NOT NULL
GROUP BY first_year
