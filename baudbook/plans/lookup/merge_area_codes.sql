-- The lookup after the usable lines of the edition are applied.
WITH edition AS (SELECT * FROM {{validate_area_code_csv}} WHERE verdict = 'ok')
SELECT area_code, known.state_code AS old_state_code,
       coalesce(edition.state_code, known.state_code) AS state_code,
       CASE WHEN known.state_code IS NULL THEN 'inserted'
            WHEN edition.state_code IS NULL THEN 'retained'
            WHEN known.state_code = edition.state_code THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM area_codes known FULL JOIN edition USING (area_code)
