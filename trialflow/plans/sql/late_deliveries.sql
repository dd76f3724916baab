SELECT record_id, nct_id, version_date, newer_version_date, received_at FROM (
    SELECT *, max(version_date) OVER (PARTITION BY nct_id ORDER BY received_at, record_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_version_date
    FROM identified
)
WHERE newer_version_date IS NOT NULL AND (version_date IS NULL OR version_date < newer_version_date)
