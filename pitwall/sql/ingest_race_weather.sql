SELECT * FROM race_weather
