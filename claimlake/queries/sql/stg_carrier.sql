SELECT * FROM carrier
