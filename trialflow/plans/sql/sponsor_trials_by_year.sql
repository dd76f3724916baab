SELECT s.sponsor_name, s.sponsor_class, CAST(year(t.start_date) AS INTEGER) AS start_year,
       count(DISTINCT t.nct_id) AS trial_count
FROM trials t
JOIN trial_sponsors ts ON ts.nct_id = t.nct_id AND ts.lead_or_collaborator = 'LEAD'
JOIN sponsors s ON s.sponsor_id = ts.sponsor_id
WHERE t.start_date >= DATE '2010-01-01' AND t.start_date < DATE '2026-01-01'
GROUP BY s.sponsor_name, s.sponsor_class, 3
ORDER BY s.sponsor_name, start_year
