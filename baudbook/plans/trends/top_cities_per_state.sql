-- The ten cities with the most distinct phones in each state.
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY count(DISTINCT phone) DESC, city_key)
       )::INTEGER AS rank_no,
       city_key, count(DISTINCT phone) AS phone_count
FROM {{located_records}}
WHERE city_key IS NOT NULL
GROUP BY state_code, city_key
QUALIFY rank_no <= 10
