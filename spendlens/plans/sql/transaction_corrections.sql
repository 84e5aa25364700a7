WITH stacked AS (
    SELECT contract_transaction_unique_key, last_modified_date, total_dollars_obligated FROM naics_extract
    UNION ALL
    SELECT contract_transaction_unique_key, last_modified_date, total_dollars_obligated FROM psc_extract
),
versions AS (
    SELECT contract_transaction_unique_key, last_modified_date, min(total_dollars_obligated) AS amount
    FROM stacked GROUP BY 1, 2
)
SELECT contract_transaction_unique_key, count(*) AS versions, min(last_modified_date) AS first_modified, max(last_modified_date) AS last_modified,
    arg_min_null(amount, last_modified_date) AS first_amount, arg_max_null(amount, last_modified_date) AS last_amount
FROM versions GROUP BY 1 HAVING count(*) >= 2
