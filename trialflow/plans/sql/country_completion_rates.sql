SELECT country, count(*) AS total_trials, sum(done)::BIGINT AS completed_trials, sum(ended)::BIGINT AS terminated_trials,
       CAST((2000 * sum(done) + sum(done + ended)) // nullif(2 * sum(done + ended), 0) * 0.1 AS DECIMAL(4, 1)) AS completion_rate_pct
FROM (
    SELECT DISTINCT l.country, t.nct_id, coalesce(t.overall_status = 'COMPLETED', false)::INT AS done,
           coalesce(t.overall_status = 'TERMINATED', false)::INT AS ended
    FROM locations l JOIN trials t USING (nct_id)
    WHERE t.start_date >= DATE '2010-01-01' AND l.country IS NOT NULL
)
GROUP BY country
ORDER BY total_trials DESC, country
