-- Every record with its state, years and phone in their usual form.
WITH years AS (
    SELECT record_id, field, candidate::VARCHAR AS reading
    FROM (
        SELECT record_id, field, year(collected_at AT TIME ZONE 'UTC') AS collected,
               regexp_extract(text, '^\s*(?:ca?\. ?|'')?(\d\d|\d{4})\s*$', 1) AS digits,
               try_cast(digits AS INTEGER) AS n,
               unnest(CASE length(digits) WHEN 2 THEN [1900 + n, 2000 + n]
                                          ELSE [n - 100, n, n + 100] END) AS candidate
        FROM board_records UNPIVOT (text FOR field IN (end_year, start_year))
    )
    WHERE candidate BETWEEN 1978 AND collected
),
mended AS (
    SELECT r.record_id,
           coalesce(upper(nullif(regexp_extract(state, '^\s*([A-Za-z]{2})\s*$', 1), '')), state)
               AS state,
           coalesce(e.reading, end_year) AS end_year, coalesce(s.reading, start_year) AS start_year,
           regexp_replace(phone, '^\s*(?:\+?1[-. ]?)?\(?(\d{3})\)?[-./ ]?(\d{3})[-./ ]?(\d{4})\s*$',
                          '\1-\2-\3') AS phone
    FROM board_records r
    LEFT JOIN years e ON e.record_id = r.record_id AND e.field = 'end_year'
    LEFT JOIN years s ON s.record_id = r.record_id AND s.field = 'start_year'
)
SELECT record_id, city, m.state, m.end_year, m.start_year, name, m.phone, software, sysop,
       collected_at,
       list_filter([
           CASE WHEN m.state <> r.state THEN 'state' END,
           CASE WHEN m.end_year <> r.end_year THEN 'end_year' END,
           CASE WHEN m.start_year <> r.start_year THEN 'start_year' END,
           CASE WHEN m.phone <> r.phone THEN 'phone' END
       ], lambda field: field IS NOT NULL) AS repaired_fields
FROM board_records r JOIN mended m USING (record_id)
