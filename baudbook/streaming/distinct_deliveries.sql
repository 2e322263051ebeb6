-- Each delivery once, with its state if the lookup knows its area code.
SELECT DISTINCT * FROM record_feed LEFT JOIN area_codes ON area_code = left(phone, 3)
