SELECT * FROM constructors
