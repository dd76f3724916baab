SELECT sponsor_name, count(DISTINCT raw_name) AS raw_variants, count(*) AS mentions
FROM named_mentions
GROUP BY sponsor_name
HAVING count(DISTINCT raw_name) >= 2
