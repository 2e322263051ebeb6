-- The first 50 and 20 rows of the two count reports.
SELECT 'starts_per_year' AS report, (row_number() OVER (ORDER BY start_year))::INTEGER AS row_no,
       start_year, NULL AS state_code, starts
FROM {{starts_per_year}}
QUALIFY row_no <= 50
UNION ALL
SELECT 'starts_per_year_per_state',
       (row_number() OVER (ORDER BY start_year, state_code))::INTEGER AS row_no,
       start_year, state_code, starts
FROM {{starts_per_year_per_state}}
QUALIFY row_no <= 20
