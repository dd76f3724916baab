SELECT record_id, nct_id, ps.statusModule.overallStatus AS overall_status, version_date AS valid_from,
       lead(version_date) OVER w AS valid_to,
       lead(record_id) OVER w IS NULL AS is_current
FROM identified
WINDOW w AS (PARTITION BY nct_id ORDER BY version_date NULLS FIRST, received_at, record_id)
