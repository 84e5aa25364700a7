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
sums AS (
    SELECT awarding_agency_name, regexp_replace(naics_code, '\.0$', '') AS naics_code, recipient_uei, sum(amount) AS total, count(*) AS n
    FROM base WHERE recipient_uei IS NOT NULL GROUP BY 1, 2, 3
),
company AS (SELECT recipient_uei FROM sums GROUP BY 1 ORDER BY sum(n) DESC, recipient_uei LIMIT 1),
own AS (SELECT * FROM sums WHERE recipient_uei IN (FROM company))
SELECT s.recipient_uei, count(*) AS shared_markets, sum(s.total) AS competitor_obligation, sum(s.n)::BIGINT AS competitor_transactions,
    sum(own.total) AS company_obligation, sum(own.n)::BIGINT AS company_transactions
FROM sums s JOIN own USING (awarding_agency_name, naics_code)
WHERE s.recipient_uei <> own.recipient_uei
GROUP BY 1 ORDER BY 3 DESC, 1
