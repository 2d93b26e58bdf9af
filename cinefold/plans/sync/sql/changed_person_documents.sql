-- uses: person_documents
SELECT d.*, p.modified
FROM person_documents d JOIN person p USING (id)
WHERE p.modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
