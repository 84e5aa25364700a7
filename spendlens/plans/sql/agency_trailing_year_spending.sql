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
agencies AS (
    SELECT awarding_agency_name, min(date_trunc('month', action_date)) AS first_month FROM base GROUP BY 1
),
months AS (
    SELECT a.awarding_agency_name, CAST(m.month AS DATE) AS month
    FROM agencies a, (SELECT unnest(generate_series(min(date_trunc('month', action_date))::TIMESTAMP, max(date_trunc('month', action_date))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM base) m
    WHERE m.month >= a.first_month
),
sums AS (
    SELECT m.awarding_agency_name, m.month,
        coalesce(sum(b.amount) FILTER (date_trunc('month', b.action_date) = m.month), 0) AS month_obligation,
        coalesce(sum(b.amount), 0) AS trailing_obligation,
        count(b.amount) AS trailing_transactions
    FROM months m LEFT JOIN base b ON b.awarding_agency_name IS NOT DISTINCT FROM m.awarding_agency_name
        AND b.action_date >= m.month - INTERVAL 11 MONTH AND b.action_date < m.month + INTERVAL 1 MONTH
    GROUP BY 1, 2
)
SELECT s.*, p.trailing_obligation AS previous_obligation
FROM sums s LEFT JOIN sums p ON p.awarding_agency_name IS NOT DISTINCT FROM s.awarding_agency_name AND p.month = s.month - INTERVAL 12 MONTH
ORDER BY s.awarding_agency_name NULLS LAST, s.month
