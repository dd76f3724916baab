SELECT CAST(received_at AS DATE) AS day,
       count(*) AS deliveries,
       count(DISTINCT nct_id) FILTER (WHERE length(nct_id) > 0) AS trials,
       count(*) FILTER (WHERE late) AS late
FROM (
    SELECT d.*,
           length(d.nct_id) > 0 AND newer IS NOT NULL AND (d.version_date IS NULL OR d.version_date < newer) AS late
    FROM (
        SELECT *, CASE WHEN length(nct_id) > 0 THEN
                   max(version_date) OVER (PARTITION BY nct_id ORDER BY received_at, record_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS newer
        FROM dated
    ) d
)
GROUP BY 1
ORDER BY day
