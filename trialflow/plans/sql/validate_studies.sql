SELECT page_file, study_pos, nct_id, reason IS NULL AS valid, reason FROM validated
