-- The share of each start year's boards that outlasted each duration.
WITH counts AS (
    SELECT first_year AS cohort_year, coalesce(valid_end - first_year, 1) AS span, count(*) AS n
    FROM {{dated_records}}
    WHERE span >= 0
    GROUP BY cohort_year, span
)
SELECT cohort_year, own.span AS duration, own.n AS closed,
       (sum(peer.n) FILTER (peer.span >= own.span))::BIGINT AS at_risk,
       coalesce(sum(peer.n) FILTER (peer.span > own.span), 0) / sum(peer.n) AS surviving_share
FROM counts own JOIN counts peer USING (cohort_year)
GROUP BY ALL
