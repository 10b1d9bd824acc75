SELECT * FROM schedule
