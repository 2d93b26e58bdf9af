-- uses: all_edits
WITH paused AS (
    SELECT *, edited_at - lag(edited_at) OVER (PARTITION BY editor_id ORDER BY edited_at) AS pause
    FROM all_edits
    WHERE editor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY editor_id ORDER BY edited_at) AS session
    FROM paused
)
SELECT editor_id, min(edited_at) AS session_start, max(edited_at) AS session_end,
       count(*) FILTER (source = 'film_edits') AS film_edits,
       count(*) FILTER (source = 'name_edits') AS name_edits,
       count(*) FILTER (source = 'link_edits') AS link_edits,
       count(*) FILTER (op = 'delete') AS deletes
FROM numbered
GROUP BY editor_id, session
