-- Where each spelling ends up by moving to more frequent neighbours.
-- DuckDB's edit distance counts bytes, so code points are compared position by position instead.
WITH RECURSIVE spellings AS (
    SELECT area_code, city_key, count(*) AS n, length(city_key) AS size
    FROM {{located_records}}
    WHERE city_key IS NOT NULL
    GROUP BY area_code, city_key
),
pointers AS (
    SELECT area_code, a.city_key AS usual_city,
           first(b.city_key ORDER BY -b.n, b.city_key) AS target
    FROM spellings a JOIN spellings b USING (area_code)
    WHERE b.n > a.n AND abs(a.size - b.size) <= 1 AND levenshtein(a.city_key, b.city_key) <= 4
          AND list_bool_or(list_transform(range(greatest(a.size, b.size)), lambda i:
              left(a.city_key, i) = left(b.city_key, i)
              AND right(a.city_key, greatest(a.size, b.size) - i - 1)
                  = right(b.city_key, greatest(a.size, b.size) - i - 1)))
    GROUP BY ALL
),
walks AS (
    SELECT area_code, city_key, n AS record_count, city_key AS usual_city, 0 AS hops FROM spellings
    UNION ALL
    SELECT area_code, city_key, record_count, target, hops + 1
    FROM walks JOIN pointers USING (area_code, usual_city)
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY area_code, city_key)
