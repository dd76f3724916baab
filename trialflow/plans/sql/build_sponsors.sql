SELECT * FROM sponsors
