-- uses: films_with_credits, films_with_genres
SELECT c.*, g.genre_link_id, g.genre_id, g.genre_name
FROM films_with_credits c
JOIN films_with_genres g USING (film_id)
