-- What becomes of each month's records.
WITH fates AS (
    SELECT date_trunc('month', collected_at AT TIME ZONE 'UTC')::DATE AS collected_month,
           CASE WHEN coalesce(phone, '') = '' THEN 1 WHEN state_code IS NULL THEN 2
                WHEN start_year IS NULL THEN 3 WHEN first_year IS NULL THEN 4 ELSE 5 END AS fate
    FROM {{interpreted_records}}
)
SELECT collected_month, count(*) AS record_count, count(*) FILTER (fate = 1) AS no_phone,
       count(*) FILTER (fate = 2) AS unknown_area, count(*) FILTER (fate = 3) AS no_start,
       count(*) FILTER (fate = 4) AS odd_start, count(*) FILTER (fate = 5) AS good_start
FROM fates
GROUP BY collected_month
