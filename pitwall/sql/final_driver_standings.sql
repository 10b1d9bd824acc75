SELECT * FROM final_driver_standings
