SELECT * FROM trials
