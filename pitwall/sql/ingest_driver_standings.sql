SELECT * FROM driver_standings
