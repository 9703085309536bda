-- Language mix of retrieved documents per day and version.
WITH c AS (
  SELECT CAST(timezone('UTC', timestamp_start) AS DATE) AS day, graph_version, d.metadata.language AS language,
         COUNT(*) AS retrievals
  FROM (SELECT timestamp_start, graph_version, UNNEST(retrieved_docs) AS d FROM turn_log) GROUP BY 1, 2, 3)
SELECT day, graph_version, language, retrievals,
       ROUND(100.0 * retrievals / SUM(retrievals) OVER (PARTITION BY day, graph_version), 2) AS share_pct
FROM c
