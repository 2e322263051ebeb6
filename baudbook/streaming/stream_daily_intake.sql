-- Deliveries on time and late, per day of collection and state.
SELECT (collected_at AT TIME ZONE 'UTC')::DATE AS collected_day, state_code,
       count(*) FILTER (arrived_at <= collected_at + INTERVAL 24 HOUR) AS on_time_count,
       count(*) FILTER (arrived_at > collected_at + INTERVAL 24 HOUR) AS late_count
FROM {{distinct_deliveries}}
GROUP BY ALL
