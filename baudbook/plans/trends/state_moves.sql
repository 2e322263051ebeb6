-- Changes of implied state between a board's successive start years.
WITH latest AS (
    SELECT name_key, sysop_key, first_year,
           arg_max(state_code, (collected_at, record_id)) AS to_state
    FROM {{dated_records}}
    WHERE name_key IS NOT NULL AND sysop_key IS NOT NULL AND sysop NOT IN {{placeholder_sysops}}
    GROUP BY ALL
),
steps AS (
    SELECT lag(to_state) OVER board AS from_state, to_state,
           first_year - lag(first_year) OVER board AS gap
    FROM latest
    WINDOW board AS (PARTITION BY name_key, sysop_key ORDER BY first_year)
)
SELECT from_state, to_state, count(*) AS moves, avg(gap) AS mean_gap
FROM steps
WHERE from_state <> to_state
GROUP BY ALL
