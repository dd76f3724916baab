SELECT overall_status, trial_count,
       CAST(CAST((2 * trial_count * 1000 + total) // (2 * total) AS DECIMAL(38, 0)) / 10 AS DECIMAL(4, 1)) AS percentage
FROM (
    SELECT overall_status, count(*) AS trial_count, sum(count(*)) OVER () AS total
    FROM current_trials WHERE start_date >= DATE '2010-01-01' GROUP BY overall_status
)
ORDER BY trial_count DESC, overall_status NULLS LAST
