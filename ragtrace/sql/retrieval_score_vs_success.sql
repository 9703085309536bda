-- RAG answer success by the turn's best retrieval score band.
WITH t AS (SELECT list_max([d.score FOR d IN coalesce(retrieved_docs, []) IF d.score IS NOT NULL]) AS top,
                  UNNEST(evaluations) AS e FROM turn_log),
b AS (SELECT CASE WHEN top IS NULL THEN NULL ELSE least(greatest(floor(top * 10), 0), 9) / 10.0 END AS band, e.overall_success AS os
      FROM t WHERE e.node_name = 'generate_answer_with_rag')
SELECT CAST(band AS DOUBLE) AS band, COUNT(*) AS evaluations, COUNT(os) AS assessed, COUNT(*) FILTER (WHERE os) AS passed,
       ROUND(100.0 * COUNT(*) FILTER (WHERE os) / NULLIF(COUNT(os), 0), 2) AS success_pct
FROM b GROUP BY band
