-- All collected and all delivered records.
SELECT city, state, end_year, start_year, name, phone, software, sysop FROM board_records
UNION ALL
SELECT city, state, end_year, start_year, name, phone, software, sysop FROM record_feed
