SELECT * FROM stg_driver_standings
