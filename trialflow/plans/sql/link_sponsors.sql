SELECT * FROM trial_sponsors
