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
        contract_award_unique_key NULLS FIRST, action_date NULLS FIRST, total_dollars_obligated NULLS FIRST, awarding_agency_name NULLS FIRST,
        recipient_uei NULLS FIRST, naics_code NULLS FIRST, product_or_service_code NULLS FIRST) = 1
),
last_rows AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY contract_award_unique_key ORDER BY action_date DESC NULLS LAST,
        last_modified_date DESC NULLS LAST, contract_transaction_unique_key DESC NULLS LAST) = 1
),
sums AS (
    SELECT contract_award_unique_key, min(action_date) AS first_action_date, max(action_date) AS last_action_date,
        count(*) AS number_of_transactions, sum(amount) AS total_obligation
    FROM current_rows GROUP BY 1
)
SELECT l.contract_award_unique_key, awarding_agency_name, recipient_uei, regexp_replace(naics_code, '\.0$', '') AS naics_code,
    product_or_service_code, first_action_date, last_action_date, number_of_transactions, total_obligation
FROM last_rows l JOIN sums s ON l.contract_award_unique_key IS NOT DISTINCT FROM s.contract_award_unique_key
