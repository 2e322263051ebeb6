-- Every line of the records file with its fields; all are null unless it is a JSON object.
-- DuckDB accepts a trailing comma and NaN, which JSON does not.
WITH objects AS (
    SELECT line_id, line,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
                     AND NOT regexp_matches(line, '(,|:\s*NaN)\s*\}\s*$') THEN line END AS object
    FROM record_lines
)
SELECT line_id, regexp_full_match(line, '[ \t]*') AS is_blank, object IS NOT NULL AS is_object,
       object ->> 'city' AS city, object ->> 'state' AS state, object ->> 'end' AS end_year,
       object ->> 'start' AS start_year, object ->> 'name' AS name, object ->> 'phone' AS phone,
       object ->> 'software' AS software, object ->> 'sysop' AS sysop,
       CASE WHEN json_type(object, 'duration') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'duration' AS INTEGER) END AS stated_duration
FROM objects
