-- The newest record of each phone.
SELECT phone, city, state, end_year, start_year, name, software, sysop, collected_at,
       CASE WHEN bool_and(from_feed) OVER (PARTITION BY phone) THEN 'inserted'
            WHEN from_feed THEN 'updated'
            ELSE 'kept' END AS outcome
FROM {{observations}}
QUALIFY age = 1
