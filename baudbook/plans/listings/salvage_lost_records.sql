-- Entries that run from a phone line to a ruled line or the next phone, and became no record.
WITH stripped AS (
    SELECT file_id, line_no, line AS raw,
           regexp_replace(line, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS line
    FROM listing_lines
),
marked AS (
    SELECT *, regexp_extract(line,
                  '^\(?(\d{3})\)?[-./ ]?(\d{3})[-./ ]?(\d{4})\s*\|([^\x{85}\x{2028}\x{2029}]*)$',
                  ['area', 'exchange', 'number', 'name']) AS loose,
           regexp_extract(raw, '^.(\d{3})-(\d{3})-(\d{4}).*\| (.*)$',
                  ['area', 'exchange', 'number', 'name']) AS regular,
           CASE WHEN loose['area'] <> '' OR regexp_matches(raw, '[\r\x{85}\x{2028}\x{2029}]')
                THEN loose ELSE regular END AS head,
           lag(regexp_full_match(line, '[-=+]{20,}'))
               OVER (PARTITION BY file_id ORDER BY line_no) AS after_rule
    FROM stripped
),
entries AS (
    SELECT *, count(*) FILTER (head.area <> '' OR after_rule)
                  OVER (PARTITION BY file_id ORDER BY line_no) AS entry
    FROM marked
),
settings AS (
    WITH listing_lines AS (SELECT * FROM stripped) SELECT * FROM {{extract_listing_fields}}
),
found AS (
    SELECT file_id, min(line_no) AS phone_line,
           arg_max(field_value, line_no) FILTER (field_name = 'city') AS city,
           arg_max(field_value, line_no) FILTER (field_name = 'state') AS state,
           arg_max(field_value, line_no) FILTER (field_name = 'end_year') AS end_year,
           arg_max(field_value, line_no) FILTER (field_name = 'start_year') AS start_year,
           regexp_replace(arg_min(head.name, line_no), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS name,
           max(concat_ws('-', head.area, head.exchange, head.number)) FILTER (head.area <> '')
               AS phone,
           arg_max(field_value, line_no) FILTER (field_name = 'software') AS software,
           arg_max(field_value, line_no) FILTER (field_name = 'sysop') AS sysop
    FROM entries LEFT JOIN settings USING (file_id, line_no)
    GROUP BY file_id, entry
),
recorded AS (
    SELECT file_id, max(line_no) AS phone_line
    FROM {{block_lines}} JOIN {{extract_listing_fields}} USING (file_id, line_no)
    WHERE field_name = 'phone' AND close_line IS NOT NULL
    GROUP BY file_id, close_line
)
SELECT * FROM found ANTI JOIN recorded USING (file_id, phone_line) WHERE phone IS NOT NULL
