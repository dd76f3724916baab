SELECT nct_id, primary_completion_date, CAST(as_of - primary_completion_date - 365 AS INTEGER) AS days_overdue,
       coalesce(list_sort(list(DISTINCT sponsor_name) FILTER (sponsor_name IS NOT NULL)), []) AS lead_sponsors
FROM trials
CROSS JOIN (SELECT CAST(max(saved_at) AS DATE) AS as_of FROM registry_pages)
LEFT JOIN (
    SELECT nct_id, sponsor_name FROM trial_sponsors JOIN sponsors USING (sponsor_id) WHERE lead_or_collaborator = 'LEAD'
) USING (nct_id)
WHERE start_date >= DATE '2010-01-01' AND overall_status IN ('COMPLETED', 'TERMINATED')
  AND has_results IS NOT TRUE AND as_of - primary_completion_date > 365
GROUP BY ALL
ORDER BY days_overdue DESC, nct_id
