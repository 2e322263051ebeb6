-- A verdict per line, with the records that depend on it.
WITH checked AS (
    SELECT line_no, fields[1] AS code, fields[2] AS state,
           CASE WHEN is_blank THEN 'blank'
                WHEN len(fields) <> 2 THEN 'field_count'
                WHEN NOT regexp_full_match(code, '\d{3}') THEN 'bad_code'
                WHEN regexp_full_match(state, ' *') THEN 'no_state' END AS fault
    FROM {{edition_fields}}
)
SELECT line_no,
       CASE WHEN count(DISTINCT state) OVER (PARTITION BY code) > 1 THEN 'conflict'
            WHEN line_no > min(line_no) OVER (PARTITION BY code) THEN 'repeat'
            ELSE 'ok' END AS verdict,
       code AS area_code, state AS state_code,
       (SELECT count(*) FROM board_records WHERE left(phone, 3) = code) AS record_count
FROM checked
WHERE fault IS NULL
UNION ALL
SELECT line_no, fault, NULL, NULL, NULL FROM checked WHERE fault IS NOT NULL
