SELECT sponsor_name,
       first(sponsor_class ORDER BY page_file, study_pos, mention_pos) AS kept_class,
       CAST(count(DISTINCT sponsor_class) + max(CASE WHEN sponsor_class IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS classes,
       count(*) AS mentions
FROM named_mentions
GROUP BY sponsor_name
HAVING count(DISTINCT sponsor_class) + max(CASE WHEN sponsor_class IS NULL THEN 1 ELSE 0 END) >= 2
