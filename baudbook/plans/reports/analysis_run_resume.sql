-- Lines and boards per start year in the three reports of an unbroken run.
SELECT 'enriched' AS report, start_year, count(*) AS line_count, count(*) AS boards
FROM {{located_records}}
GROUP BY start_year
UNION ALL
SELECT 'starts_per_year', start_year, 1, starts FROM {{starts_per_year}}
UNION ALL
SELECT 'starts_per_year_per_state', start_year, count(*), sum(starts)::BIGINT
FROM {{starts_per_year_per_state}}
GROUP BY start_year
