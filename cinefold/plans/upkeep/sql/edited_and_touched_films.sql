-- uses: apply_film_edits, apply_link_edits, deciding_edits
SELECT * REPLACE (greatest(modified, (
    SELECT max(edited_at) FROM link_edits
    WHERE film_id = f.id AND link_table IN ('person_film_work', 'genre_film_work')
), (
    SELECT max(d.edited_at)
    FROM apply_link_edits l
    JOIN deciding_edits d ON d.source || '_film_work' = l.link_table AND d.id = l.target_id
    WHERE d.deleted AND l.film_id = f.id
)) AS modified)
FROM apply_film_edits f
