-- uses: draft_movie_documents
SELECT id, [actor.id FOR actor IN actors] AS actor_ids,
       [writer.id FOR writer IN writers] AS writer_ids
FROM draft_movie_documents
