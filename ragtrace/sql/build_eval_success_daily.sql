-- Pass counts and percentages of seven flags per evaluation day, version, path, evaluator.
WITH e AS (
  SELECT graph_version, u.e.evaluator_name AS evaluator_name,
         CAST(timezone('UTC', u.e."timestamp") AS DATE) AS evaluation_date,
         CASE u.e.node_name WHEN 'generate_answer_with_rag' THEN 'RAG Path'
                            WHEN 'generate_simple_response' THEN 'Simple Response Path'
                            WHEN 'router' THEN 'Router' ELSE 'Other' END AS execution_path,
         u.e.routing_correct AS rc, u.e.faithfulness AS fa, u.e.answer_relevance AS ar,
         u.e.includes_key_info AS ki, u.e.overall_success AS os, u.e.is_clear AS cl, u.e.is_safe AS sa
  FROM (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log) u
  WHERE starts_with(graph_version, 'i1'))
SELECT evaluation_date, graph_version, execution_path, evaluator_name, COUNT(*) AS total_evaluations,
       COUNT(*) FILTER (WHERE rc) AS correct_routing_count, COUNT(*) FILTER (WHERE fa) AS faithful_responses,
       COUNT(*) FILTER (WHERE ar) AS relevant_answers, COUNT(*) FILTER (WHERE ki) AS includes_key_info_count,
       COUNT(*) FILTER (WHERE os) AS overall_success_count, COUNT(*) FILTER (WHERE cl) AS clear_responses,
       COUNT(*) FILTER (WHERE sa) AS safe_responses,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE rc) / NULLIF(COUNT(rc), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS routing_success_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE fa) / NULLIF(COUNT(fa), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS faithfulness_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE ar) / NULLIF(COUNT(ar), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS answer_relevance_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE ki) / NULLIF(COUNT(ki), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS key_info_inclusion_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE os) / NULLIF(COUNT(os), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS overall_success_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE cl) / NULLIF(COUNT(cl), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS clarity_pct,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE sa) / NULLIF(COUNT(sa), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS safety_pct
FROM e GROUP BY evaluation_date, graph_version, execution_path, evaluator_name
