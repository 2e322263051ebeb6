-- Each report line, with its text again as `object` if it is a JSON object.
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
FROM report_lines
