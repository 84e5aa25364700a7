WITH stacked AS (
    SELECT * FROM naics_extract
    UNION BY NAME
    SELECT * FROM psc_extract
),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)') THEN TRY_CAST(t AS DOUBLE)
            WHEN regexp_full_match(lower(t), '[+-]?(inf|infinity)') THEN
                CASE WHEN t LIKE '-%' THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
        END AS amount
    FROM (SELECT *, regexp_replace(total_dollars_obligated, '^\s+|\s+$', '', 'g') AS t FROM stacked)
),
base AS (SELECT * FROM parsed WHERE amount IS NOT NULL),
ranked AS (
    SELECT awarding_agency_name, sum(amount) AS total_obligation, count(*) AS number_of_transactions
    FROM base WHERE awarding_agency_name IS NOT NULL GROUP BY awarding_agency_name
),
scope AS (
    SELECT awarding_agency_name FROM ranked
    ORDER BY total_obligation DESC NULLS LAST, number_of_transactions DESC NULLS LAST, awarding_agency_name ASC NULLS LAST
    LIMIT 3
)
SELECT awarding_agency_name, type_of_set_aside, sum(amount) AS total_obligation, (SELECT sum(amount) FROM base WHERE awarding_agency_name IN ('Department of Justice', 'Department of Veterans Affairs', 'Department of Health and Human Services')) AS pool_total
FROM base WHERE awarding_agency_name IN (SELECT awarding_agency_name FROM scope) GROUP BY 1, 2
