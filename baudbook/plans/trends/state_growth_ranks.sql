-- Share, rank and growth of each state's starts per year.
WITH counts AS (
    SELECT first_year AS calendar_year, state_code, count(*) AS starts
    FROM {{dated_records}}
    GROUP BY ALL
)
SELECT own.*, own.starts / sum(own.starts) OVER (PARTITION BY own.calendar_year) AS year_share,
       (rank() OVER (PARTITION BY own.calendar_year ORDER BY own.starts DESC))::INTEGER AS rank_no,
       coalesce(earlier.starts, 0) AS previous_starts,
       (own.starts - earlier.starts) / earlier.starts AS growth
FROM counts own
LEFT JOIN counts earlier
    ON earlier.state_code = own.state_code AND earlier.calendar_year = own.calendar_year - 1
