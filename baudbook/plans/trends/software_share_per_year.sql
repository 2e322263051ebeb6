-- Each product's share of a year's starts.
SELECT first_year AS calendar_year, product, count(*) AS starts,
       count(*) / sum(count(*)) OVER (PARTITION BY first_year) AS year_share
FROM {{dated_records}}
GROUP BY first_year, product
