-- Score profile by rank position in the result list.
SELECT graph_version, CAST(pos AS INTEGER) AS position, COUNT(*) AS elements,
       AVG(d.score) AS avg_score, AVG(d.metadata.original_score) AS avg_original_score,
       AVG(d.metadata.rerank_score) AS avg_rerank_score
FROM (SELECT graph_version, UNNEST(retrieved_docs) AS d, UNNEST(range(1, len(retrieved_docs) + 1)) AS pos
      FROM turn_log WHERE len(retrieved_docs) > 0)
GROUP BY graph_version, pos
