-- How often the listing at each url changes, allowing for changes that no download saw.
SELECT url, count(*) - 1 AS revisits, count(*) FILTER (verdict = 'changed') AS changes,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS observed_days,
       -ln(1 - changes / (revisits + 0.5)) / (observed_days / revisits) AS changes_per_day
FROM downloads JOIN {{unchanged_downloads}} USING (file_id)
GROUP BY url
HAVING observed_days > 0
