-- The values of the sysop field that name nobody.
SELECT DISTINCT sysop FROM main.board_records
WHERE regexp_replace(lower(sysop), '[^\pL\pN]+', '', 'g')
    IN ('anonymous', 'na', 'none', 'operator', 'staff', 'sysop', 'unknown', 'various')
