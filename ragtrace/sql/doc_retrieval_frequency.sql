-- Retrieval counts of every catalog document, including never retrieved ones.
WITH d AS (SELECT run_id, thread_id, turn_index, timestamp_start, u.d.metadata.id AS doc_id, u.d.score AS score
           FROM (SELECT run_id, thread_id, turn_index, timestamp_start, UNNEST(retrieved_docs) AS d FROM turn_log) u),
a AS (SELECT doc_id, COUNT(*) AS retrievals, COUNT(DISTINCT (run_id, thread_id, turn_index)) AS distinct_turns,
             AVG(score) AS avg_score, MIN(timestamp_start) AS first_retrieved_at, MAX(timestamp_start) AS last_retrieved_at
      FROM d WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT c.doc_id, c.source, c.language, coalesce(a.retrievals, 0) AS retrievals,
       coalesce(a.distinct_turns, 0) AS distinct_turns, a.avg_score, a.first_retrieved_at, a.last_retrieved_at
FROM doc_catalog c LEFT JOIN a ON a.doc_id = c.doc_id
