SELECT * FROM stg_constructors
