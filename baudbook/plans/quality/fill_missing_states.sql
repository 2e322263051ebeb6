-- The area's most reported state for each record that has none.
WITH records AS (SELECT * FROM {{interpreted_records}}),
winners AS (
    SELECT area_code, state AS majority_state,
           count(*) / sum(count(*)) OVER (PARTITION BY area_code) AS vote_share
    FROM records
    WHERE regexp_full_match(state, '[A-Z]{2}')
    GROUP BY area_code, state
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY count(*) DESC, state) = 1
)
SELECT record_id, area_code, majority_state, vote_share, state_code,
       majority_state = state_code AS agrees
FROM records LEFT JOIN winners USING (area_code)
WHERE coalesce(state, '') = ''
