SELECT * FROM drivers
