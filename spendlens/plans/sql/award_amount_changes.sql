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
current_rows AS (
    SELECT * FROM base
    QUALIFY row_number() OVER (PARTITION BY contract_transaction_unique_key ORDER BY last_modified_date DESC NULLS LAST,
        contract_award_unique_key NULLS FIRST, modification_number NULLS FIRST, total_dollars_obligated NULLS FIRST) = 1
)
SELECT contract_award_unique_key, base_obligation, modifications, obligation_change, total_obligation,
    CASE WHEN base_obligation > 0 THEN round(obligation_change * 100.0 / base_obligation, 2) END AS change_percentage
FROM (
    SELECT contract_award_unique_key,
        sum(amount) FILTER (modification_number = '0') AS base_obligation,
        count(*) FILTER (modification_number <> '0') AS modifications,
        coalesce(sum(amount) FILTER (modification_number <> '0'), 0) AS obligation_change,
        sum(amount) AS total_obligation
    FROM current_rows GROUP BY 1
)
