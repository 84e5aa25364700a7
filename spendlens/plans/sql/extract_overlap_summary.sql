WITH raw AS (
    SELECT 1 AS in_naics, 0 AS in_psc, * FROM naics_extract
    UNION ALL BY NAME
    SELECT 0 AS in_naics, 1 AS in_psc, * FROM psc_extract
),
whole_rows AS (
    SELECT * EXCLUDE (in_naics, in_psc), sum(in_naics) AS nl, sum(in_psc) AS nr
    FROM raw GROUP BY ALL
)
SELECT CASE WHEN nl > 0 AND nr > 0 THEN 'both' WHEN nl > 0 THEN 'naics_only' ELSE 'psc_only' END AS category,
    count(*) AS distinct_rows, sum(nl + nr) AS raw_rows
FROM whole_rows GROUP BY 1 ORDER BY 1
