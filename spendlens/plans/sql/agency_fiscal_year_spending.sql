WITH stacked AS (
    SELECT 'naics' AS source, * FROM naics_extract
    UNION ALL BY NAME
    SELECT 'psc' AS source, * FROM psc_extract
),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)') THEN TRY_CAST(t AS DOUBLE)
            WHEN regexp_full_match(lower(t), '[+-]?(inf|infinity)') THEN
                CASE WHEN t LIKE '-%' THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
        END AS parsed_amount
    FROM (SELECT *, regexp_replace(total_dollars_obligated, '^\s+|\s+$', '', 'g') AS t FROM stacked)
),
base AS (
    SELECT *,
        CASE WHEN coalesce(parsed_amount, 0) > CAST(9223372036854775807 AS DOUBLE)
             THEN CAST(9223372036854775807 AS DOUBLE) ELSE coalesce(parsed_amount, 0) END AS amount
    FROM parsed
),
ranked AS (
    SELECT awarding_agency_name, sum(amount) AS total_obligation, count(*) AS number_of_transactions
    FROM base GROUP BY awarding_agency_name
),
scope AS (
    SELECT awarding_agency_name FROM ranked
    ORDER BY total_obligation DESC NULLS LAST, number_of_transactions DESC NULLS LAST, awarding_agency_name ASC NULLS LAST
    LIMIT 3
)
SELECT awarding_agency_name, action_date_fiscal_year, sum(amount) AS total_obligation, count(*) AS number_of_transactions
FROM base GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
