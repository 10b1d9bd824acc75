SELECT * FROM final_constructor_standings
