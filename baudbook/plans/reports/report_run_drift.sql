-- The yearly figures that differ between successive sound runs.
WITH entries AS (
    SELECT run_id, object ->> 'start' AS start_year, try_cast(object ->> 'count' AS BIGINT) AS n,
           json_type(object, 'start') = 'VARCHAR'
               AND json_type(object, 'count') IN ('BIGINT', 'UBIGINT') AS sound
    FROM {{report_objects}}
    WHERE report = 'starts_per_year'
),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM entries
    GROUP BY run_id
    HAVING bool_and(coalesce(sound, false))
)
SELECT runs.run_id, start_year, previous_run_id,
       coalesce(sum(n) FILTER (entries.run_id = previous_run_id), 0)::BIGINT AS previous_starts,
       coalesce(sum(n) FILTER (entries.run_id = runs.run_id), 0)::BIGINT AS starts,
       starts - previous_starts AS difference
FROM runs JOIN entries ON entries.run_id IN (runs.run_id, previous_run_id)
WHERE previous_run_id IS NOT NULL
GROUP BY runs.run_id, start_year, previous_run_id
HAVING difference <> 0
