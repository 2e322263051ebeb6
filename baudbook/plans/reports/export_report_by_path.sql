-- The enriched records, numbered from the greatest record id down.
SELECT row_number() OVER (ORDER BY record_id DESC) AS element_no, *
FROM {{enriched_records_report}}
