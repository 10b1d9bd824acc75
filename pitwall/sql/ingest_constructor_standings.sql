SELECT * FROM constructor_standings
