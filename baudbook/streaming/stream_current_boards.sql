-- Each phone's newest delivery.
SELECT phone, delivery_id, city, state, end_year, start_year, name, software, sysop, collected_at,
       state_code, count(*) OVER (PARTITION BY phone) AS deliveries
FROM {{distinct_deliveries}}
WHERE phone <> ''
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY collected_at DESC, delivery_id DESC) = 1
