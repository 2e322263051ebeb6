-- Contents that were delivered and are not in the collection.
SELECT city, state, end_year, start_year, name, phone, software, sysop
FROM record_feed
WHERE phone <> ''
EXCEPT
SELECT city, state, end_year, start_year, name, phone, software, sysop FROM board_records
