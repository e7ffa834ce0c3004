SELECT id, name, mobile, email FROM subscribers WHERE name = 'Nortessa'
