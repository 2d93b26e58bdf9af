-- uses: apply_link_edits, deciding_edits
SELECT *
FROM apply_link_edits l
WHERE film_id NOT IN (SELECT id FROM deciding_edits WHERE deleted AND source = 'film_work')
  AND NOT EXISTS (SELECT 1 FROM deciding_edits d
                  WHERE deleted AND d.source || '_film_work' = l.link_table AND d.id = l.target_id)
