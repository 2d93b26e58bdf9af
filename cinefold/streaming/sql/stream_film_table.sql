-- uses: apply_film_edits
SELECT * FROM apply_film_edits
