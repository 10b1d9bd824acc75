SELECT * FROM championship_progression
