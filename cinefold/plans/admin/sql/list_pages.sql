-- uses: list_entries
WITH keyed AS (
    SELECT *, if((entity = 'film_work') <> (sort_key IN ('name', '-name')), sort_key, NULL) AS key
    FROM list_entries
)
SELECT *, count(*) OVER (PARTITION BY search_id) AS total,
       row_number() OVER (PARTITION BY search_id ORDER BY
           CASE key WHEN 'title' THEN title WHEN 'type' THEN type WHEN 'name' THEN name END
               NULLS LAST,
           CASE key WHEN '-title' THEN title WHEN '-type' THEN type WHEN '-name' THEN name END
               DESC NULLS FIRST,
           CASE key WHEN 'creation_date' THEN creation_date END NULLS LAST,
           CASE key WHEN '-creation_date' THEN creation_date END DESC NULLS FIRST,
           CASE key WHEN 'rating' THEN rating END NULLS LAST,
           CASE key WHEN '-rating' THEN rating END DESC NULLS FIRST,
           id DESC) AS position
FROM keyed
QUALIFY (position + 99) // 100 = coalesce(page, 1)
