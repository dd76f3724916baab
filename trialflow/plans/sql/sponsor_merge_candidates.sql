SELECT * FROM (
WITH comparable AS (
    SELECT *, regexp_replace(' ' || lower(sponsor_name) || ' ', '[^\p{L}\p{M}\p{N}]+', ' ', 'g') AS text FROM sponsors
),
listed AS (
    SELECT *, list_distinct([substr(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS pieces,
           (SELECT count(DISTINCT nct_id) FROM trial_sponsors ts WHERE ts.sponsor_id = c.sponsor_id) AS trials
    FROM comparable c
),
name_pieces AS (SELECT *, len(pieces) AS size, unnest(pieces) AS piece FROM listed)
SELECT a.sponsor_id, b.sponsor_id AS other_sponsor_id, any_value(a.sponsor_name) AS sponsor_name,
       any_value(b.sponsor_name) AS other_sponsor_name,
       count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity,
       any_value(a.trials) AS trials, any_value(b.trials) AS other_trials
FROM name_pieces a JOIN name_pieces b ON a.piece = b.piece AND a.sponsor_id < b.sponsor_id
GROUP BY a.sponsor_id, b.sponsor_id
HAVING 5 * count(*) >= 4 * (any_value(a.size) + any_value(b.size) - count(*))
)
