-- uses: all_cells
SELECT source, count(DISTINCT id) AS rows, count(field) - count(value) AS null_values,
       coalesce(sum(length(value))
           FILTER (field NOT IN ('creation_date', 'rating', 'created', 'modified')),
           0)::BIGINT AS text_chars,
       max(CASE WHEN field = 'created' THEN value::TIMESTAMPTZ END) AS latest_created
FROM unnest(['film_work', 'person', 'genre', 'person_film_work',
         'genre_film_work']) AS tables(source)
LEFT JOIN all_cells USING (source)
GROUP BY source
