SELECT * FROM stg_constructor_standings
