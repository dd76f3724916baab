SELECT facility_name, city, state, country, condition_name, count(DISTINCT nct_id) AS trial_count,
       list_sort(list(DISTINCT nct_id)) AS nct_ids
FROM locations l JOIN trials t USING (nct_id) JOIN trial_conditions USING (nct_id) JOIN conditions USING (condition_id)
WHERE l.status = 'RECRUITING' AND t.overall_status = 'RECRUITING' AND facility_name IS NOT NULL
GROUP BY facility_name, city, state, country, condition_name
HAVING count(DISTINCT nct_id) >= 2
