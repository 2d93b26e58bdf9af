SELECT id, name, modified, name IS NOT NULL AS valid,
       coalesce(modified > TIMESTAMPTZ '2024-06-01 00:00:00+00', false) AS changed
FROM genre
