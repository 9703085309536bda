-- Retrieval volume, turns served, score spread and rerank lift per version and source.
WITH d AS (SELECT run_id, thread_id, turn_index, graph_version, u.d.score AS score, u.d.metadata.source AS src,
                  u.d.metadata.rerank_score - u.d.metadata.original_score AS lift
           FROM (SELECT run_id, thread_id, turn_index, graph_version, UNNEST(retrieved_docs) AS d FROM turn_log) u)
SELECT graph_version, src AS doc_metadata_source, COUNT(*) AS documents,
       COUNT(DISTINCT (run_id, thread_id, turn_index)) AS distinct_turns,
       AVG(score) AS avg_score, MIN(score) AS min_score, MAX(score) AS max_score, AVG(lift) AS avg_rerank_lift
FROM d GROUP BY graph_version, src
