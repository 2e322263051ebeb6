-- The three reports of the records file and the edited lookup, summarised.
WITH board_records AS (SELECT * FROM {{json_records}}),
area_codes AS (SELECT * FROM {{read_area_code_csv}})
SELECT 'starts_per_year_per_state' AS report, start_year, state_code, starts AS boards,
       NULL::BIGINT AS duration_sum
FROM {{starts_per_year_per_state}}
UNION ALL
SELECT 'starts_per_year', start_year, NULL, starts, NULL FROM {{starts_per_year}}
UNION ALL
SELECT 'enriched', NULL, state_code, count(*), coalesce(sum(duration), 0)::BIGINT
FROM {{located_records}}
GROUP BY state_code
