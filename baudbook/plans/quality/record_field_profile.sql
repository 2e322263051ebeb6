-- Null, blank and distinct values per month and field.
SELECT date_trunc('month', collected_at AT TIME ZONE 'UTC')::DATE AS collected_month, field_name,
       count(*) AS record_count, count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, '[\x00- ]*')) AS blank_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM board_records UNPIVOT INCLUDE NULLS (
    text FOR field_name IN (city, state, end_year, start_year, name, phone, software, sysop)
)
GROUP BY ALL
