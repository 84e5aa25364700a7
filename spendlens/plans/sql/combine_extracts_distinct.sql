WITH stacked AS (
    SELECT * FROM naics_extract
    UNION BY NAME
    SELECT * FROM psc_extract
)
SELECT * FROM stacked
