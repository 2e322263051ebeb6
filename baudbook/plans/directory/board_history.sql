-- Each phone's runs of equal observations.
WITH kept AS (
    SELECT *, [city, state, end_year, start_year, name, software, sysop] AS details
    FROM {{observations}}
    QUALIFY age = min(age) OVER (PARTITION BY phone, collected_at)
),
marked AS (
    SELECT *, details IS DISTINCT FROM
                  lag(details) OVER (PARTITION BY phone ORDER BY collected_at) AS opens
    FROM kept
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY collected_at))::INTEGER
                  AS version_no
    FROM marked
)
SELECT phone, version_no, city, state, end_year, start_year, name, software, sysop,
       min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY phone ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY phone, version_no, city, state, end_year, start_year, name, software, sysop
