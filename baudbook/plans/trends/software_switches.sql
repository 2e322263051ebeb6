-- Changes of product between a board's successive start years.
WITH kept AS (
    SELECT name_key, sysop_key, first_year,
           arg_max(product, (collected_at, record_id)) AS to_product
    FROM {{interpreted_records}}
    WHERE COLUMNS('^(name_key|sysop_key|product|first_year)$') IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT lag(to_product) OVER board AS from_product, to_product,
           first_year - lag(first_year) OVER board AS gap
    FROM kept
    WINDOW board AS (PARTITION BY name_key, sysop_key ORDER BY first_year)
)
SELECT from_product, to_product, count(*) AS switches, avg(gap) AS mean_gap
FROM steps
WHERE from_product <> to_product
GROUP BY ALL
