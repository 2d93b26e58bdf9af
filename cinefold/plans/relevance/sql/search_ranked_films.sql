WITH texts AS (
    SELECT id AS film_id,
           regexp_extract_all(concat_ws(' ', title, description), '[\p{L}\p{N}]+') AS words
    FROM film_work
), held AS (
    SELECT film_id, length, term, count(*) AS times, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT film_id, len(words) AS length, lower(unnest(words)) AS term FROM texts)
    GROUP BY film_id, length, term
), asked AS (
    SELECT DISTINCT search_id, lower(unnest(regexp_extract_all(q, '[\p{L}\p{N}]+'))) AS term
    FROM admin_searches
    WHERE entity = 'film_work'
), scores AS (
    SELECT search_id, film_id,
           sum(ln(1 + (films - holders + 0.5) / (holders + 0.5))
               * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM held JOIN asked USING (term),
         (SELECT count(*) AS films, avg(len(words)) AS mean_length FROM texts)
    GROUP BY search_id, film_id
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC,
           film_id)::INTEGER AS rank,
       film_id, score
FROM scores
QUALIFY rank <= 10
