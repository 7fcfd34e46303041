SELECT * FROM advertisements
