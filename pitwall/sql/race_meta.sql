SELECT * FROM race_meta
