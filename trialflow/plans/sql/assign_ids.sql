SELECT page_file, study_pos, mention_pos,
       CAST(row_number() OVER (ORDER BY page_file, study_pos, mention_pos) AS BIGINT) AS row_id
FROM valid_mentions
