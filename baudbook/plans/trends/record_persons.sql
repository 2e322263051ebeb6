-- Every record once for each folded name in its sysop field.
WITH pieces AS (SELECT *, unnest(string_split(sysop, ',')) AS piece FROM {{interpreted_records}})
SELECT *, lower(regexp_replace(piece, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS person
FROM pieces
WHERE person <> ''
