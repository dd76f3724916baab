SELECT * FROM conditions
