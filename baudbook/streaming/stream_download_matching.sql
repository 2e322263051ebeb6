-- Each request with the downloads that answered it within an hour.
WITH requests AS (
    SELECT DISTINCT page_id, target_url, fetched_at
    FROM {{download_manifest}} JOIN index_pages USING (page_id)
)
SELECT r.page_id, target_url, file_id,
       (epoch_us(d.fetched_at) - epoch_us(r.fetched_at)) // 1000000 AS wait_seconds
FROM requests r
LEFT JOIN downloads d
    ON d.page_id = r.page_id AND d.url = target_url AND http_status = 200
       AND d.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 1 HOUR
