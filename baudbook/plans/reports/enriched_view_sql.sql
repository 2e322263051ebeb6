-- Records per state and duration.
SELECT state_code, duration, count(*) AS boards FROM {{located_records}} GROUP BY ALL
