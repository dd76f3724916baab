SELECT * FROM trial_conditions
