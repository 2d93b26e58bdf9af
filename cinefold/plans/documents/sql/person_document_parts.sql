-- uses: draft_person_documents
SELECT id, full_name, role, part, film_ids[part * 400 - 399:part * 400] AS film_ids
FROM draft_person_documents,
     unnest(generate_series(1, greatest(1, (len(film_ids) + 399) // 400))) AS parts(part)
