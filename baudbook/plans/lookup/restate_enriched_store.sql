-- The records that match the merged lookup.
SELECT record_id, area_code, phone, name, start_year, old_state_code, state_code
FROM board_records JOIN {{merge_area_codes}} ON area_code = left(phone, 3)
