SELECT id, title, rating FROM film_work WHERE isnan(rating) OR rating < 0 OR rating > 100
