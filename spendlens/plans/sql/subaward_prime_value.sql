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
        contract_award_unique_key NULLS FIRST, action_date NULLS FIRST, total_dollars_obligated NULLS FIRST) = 1
)
SELECT subaward_report_id, subaward_number, prime_award_unique_key, subawardee_uei, subaward_action_date, subaward_amount,
    prime_obligation, last_prime_action_date,
    CASE WHEN isfinite(subaward_amount) AND prime_obligation > 0 THEN round(subaward_amount * 100.0 / prime_obligation, 2) END AS subaward_percentage
FROM (
    SELECT s.*,
        CASE WHEN EXISTS (SELECT 1 FROM current_rows c WHERE c.contract_award_unique_key = s.prime_award_unique_key) THEN
            coalesce((SELECT sum(amount) FROM current_rows c
                WHERE c.contract_award_unique_key = s.prime_award_unique_key AND c.action_date <= s.subaward_action_date), 0) END AS prime_obligation,
        (SELECT max(action_date) FROM current_rows c
            WHERE c.contract_award_unique_key = s.prime_award_unique_key AND c.action_date <= s.subaward_action_date) AS last_prime_action_date
    FROM subawards s
)
