SELECT id, name FROM genre
