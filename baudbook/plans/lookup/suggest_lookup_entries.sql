-- The state that most phones of each unknown area code report, with its Wilson lower bound.
WITH tallies AS (
    SELECT left(phone, 3) AS area_code, state AS state_code, count(DISTINCT phone) AS votes
    FROM board_records
    WHERE regexp_full_match(phone, '\d{3}-\d{3}-\d{4}') AND regexp_full_match(state, '[A-Z]{2}')
    GROUP BY ALL
),
winners AS (
    SELECT *, (sum(votes) OVER (PARTITION BY area_code))::BIGINT AS n, 1.96::DOUBLE AS z
    FROM tallies ANTI JOIN area_codes USING (area_code)
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY votes DESC, state_code) = 1
)
SELECT area_code, state_code, votes, n AS all_votes,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
           AS least_share,
       least_share > 0.5 AS is_safe
FROM (SELECT *, votes / n AS p FROM winners)
