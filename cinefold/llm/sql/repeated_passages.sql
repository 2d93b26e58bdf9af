WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(doc_id, 9223372036854775807) AS place,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, place, unnest(if(len(words) = 0, [NULL], words)) AS word,
           unnest(range(len(words))) AS position, len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
               PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS passage
    FROM words
), judged AS (
    SELECT *, position + 50 <= n_words AND min(place) OVER (PARTITION BY passage) < place AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
               PARTITION BY row_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
           ) AS removed
    FROM judged
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM covered
GROUP BY row_id, doc_id, n_words
