-- uses: apply_name_edits
SELECT id, name, description, created, modified FROM apply_name_edits WHERE entity = 'genre'
