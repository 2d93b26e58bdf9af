-- uses: apply_name_edits
SELECT id, name AS full_name, created, modified FROM apply_name_edits WHERE entity = 'person'
