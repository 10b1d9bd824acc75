SELECT * FROM stg_drivers
