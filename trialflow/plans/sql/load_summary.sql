SELECT
    CAST((SELECT count(*) FROM validated WHERE reason IS NULL) AS BIGINT) AS total_loaded,
    CAST((SELECT count(*) FROM validated WHERE reason IS NOT NULL) AS BIGINT) AS total_skipped,
    CAST((SELECT count(*) FROM sponsors) AS BIGINT) AS unique_sponsors,
    CAST((SELECT count(*) FROM conditions) AS BIGINT) AS unique_conditions
