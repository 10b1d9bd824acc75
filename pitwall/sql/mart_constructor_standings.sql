SELECT * FROM mart_constructor_standings
