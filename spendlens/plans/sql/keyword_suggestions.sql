WITH described AS (
    SELECT transaction_description AS d FROM naics_extract WHERE transaction_description IS NOT NULL
    UNION ALL
    SELECT transaction_description FROM psc_extract WHERE transaction_description IS NOT NULL
),
told AS (
    SELECT regexp_matches(d, '(?i)(?:cloud)|(?:help.*desk)|(?:étude)|(?:widget)')::INT AS found,
        list_distinct(list_transform(regexp_extract_all(d, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS words
    FROM described
),
counts AS (SELECT word, sum(found)::BIGINT AS matching_rows, count(*) AS all_rows FROM (SELECT found, unnest(words) AS word FROM told) GROUP BY 1)
SELECT word, matching_rows, all_rows, (matching_rows / (SELECT sum(found) FROM told)) / (all_rows / (SELECT count(*) FROM told)) AS lift
FROM counts WHERE matching_rows > 0 ORDER BY 4 DESC, 2 DESC, 1
