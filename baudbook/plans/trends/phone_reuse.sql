-- The successive holders of each number that had several.
WITH holders AS (
    SELECT phone, name_key, min(first_year) AS first_year, max(last_year) AS last_year
    FROM {{interpreted_records}}
    WHERE phone <> '' AND name_key IS NOT NULL AND first_year IS NOT NULL
    GROUP BY ALL
)
SELECT phone, (row_number() OVER turns)::INTEGER AS holder_no, name_key, first_year, last_year,
       first_year - lag(last_year) OVER turns AS gap_years
FROM holders
WINDOW turns AS (PARTITION BY phone ORDER BY first_year, last_year, name_key)
QUALIFY count(*) OVER (PARTITION BY phone) > 1
