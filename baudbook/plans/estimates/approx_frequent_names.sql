-- Names that at least one in 1,000 named records bear.
SELECT name_key, count(*) AS approx_count
FROM {{interpreted_records}}
WHERE name_key IS NOT NULL
GROUP BY name_key
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
