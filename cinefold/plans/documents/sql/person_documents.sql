-- uses: draft_person_documents
SELECT *, full_name IS NOT NULL AND role IS NOT NULL AS valid
FROM draft_person_documents
