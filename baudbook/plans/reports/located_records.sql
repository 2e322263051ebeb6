-- The interpreted records whose area code is in the lookup.
SELECT * FROM {{interpreted_records}} WHERE area_code IN (SELECT area_code FROM area_codes)
