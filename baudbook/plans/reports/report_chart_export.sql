-- Each sound report file as one array, last line first.
SELECT run_id, report, count(*) AS line_count, count(*) - count(object) AS bad_lines,
       CASE WHEN bad_lines = 0
            THEN '[' || string_agg(line, ',' ORDER BY line_no DESC) || ']' END AS chart_json
FROM {{report_objects}}
GROUP BY run_id, report
