-- uses: memberships
WITH casts AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM memberships)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a
JOIN casts b ON a.person_id = b.person_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING shared >= 3 AND similarity >= 0.5
