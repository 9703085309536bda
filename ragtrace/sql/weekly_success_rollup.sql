-- Weekly overall success per version, execution path and evaluator (i1 family).
WITH e AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', u.e."timestamp") AS DATE)) AS DATE) AS week_start, graph_version,
         CASE u.e.node_name WHEN 'generate_answer_with_rag' THEN 'RAG Path'
                            WHEN 'generate_simple_response' THEN 'Simple Response Path'
                            WHEN 'router' THEN 'Router' ELSE 'Other' END AS execution_path,
         u.e.evaluator_name AS evaluator_name, u.e.overall_success AS os
  FROM (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log) u WHERE starts_with(graph_version, 'i1'))
SELECT week_start, graph_version, execution_path, evaluator_name, COUNT(*) AS total_evaluations,
       COUNT(*) FILTER (WHERE os) AS overall_success_count,
       ROUND(100.0 * COUNT(*) FILTER (WHERE os) / NULLIF(COUNT(os), 0), 2) AS overall_success_pct
FROM e GROUP BY 1, 2, 3, 4
