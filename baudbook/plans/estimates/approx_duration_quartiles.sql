-- Quartiles of known duration per product.
SELECT product, count(*) AS boards, quantile_disc(duration, 0.25) AS q25,
       quantile_disc(duration, 0.5) AS q50, quantile_disc(duration, 0.75) AS q75
FROM {{interpreted_records}}
WHERE product IS NOT NULL AND first_year IS NOT NULL AND valid_end IS NOT NULL
GROUP BY product
