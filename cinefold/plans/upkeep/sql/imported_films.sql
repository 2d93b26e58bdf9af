-- uses: film_form_validation
SELECT DISTINCT form_id,
       coalesce(trim(title, ' '), '') AS title,
       coalesce(trim(description, ' '), '') AS description,
       creation_date::DATE AS creation_date,
       nullif(trim(rating, ' '), '')::DOUBLE AS rating,
       coalesce(nullif(trim(type, ' '), ''), 'movie') AS type,
       coalesce(trim(certificate, ' '), '') AS certificate,
       nullif(trim(file_path, ' '), '') AS file_path,
       submitted_at AS created,
       submitted_at AS modified,
       list_sort(list_distinct(coalesce(genre_ids, []))) AS genre_ids,
       list_sort(list_distinct([
           {'person_id': c.person_id, 'role': coalesce(nullif(trim(c.role, ' '), ''), 'actor')}
           FOR c IN coalesce(credits, [])
       ])) AS credits
FROM film_forms
WHERE form_id IN (SELECT form_id FROM film_form_validation WHERE accepted)
