SELECT record_id, nct_id, version_date, from_status, to_status FROM (
    SELECT record_id, nct_id, version_date, ps.statusModule.overallStatus AS to_status,
           lag(ps.statusModule.overallStatus) OVER w AS from_status,
           row_number() OVER w AS n
    FROM identified
    WINDOW w AS (PARTITION BY nct_id ORDER BY version_date NULLS FIRST, received_at, record_id)
)
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
