-- uses: apply_film_edits AS film_work, edited_people AS person, edited_credits AS person_film_work
-- uses: person_documents
SELECT * EXCLUDE (valid) FROM person_documents WHERE valid
