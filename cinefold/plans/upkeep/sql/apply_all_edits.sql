-- uses: edited_and_touched_films AS film_work, edited_people AS person, edited_genres AS genre
-- uses: surviving_credits AS person_film_work, surviving_genre_links AS genre_film_work
-- uses: catalog_totals
SELECT * FROM catalog_totals
