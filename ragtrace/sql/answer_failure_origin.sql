-- Where failed answers first went wrong, per graph version.
WITH t AS (
  SELECT graph_version, list_transform(list_filter(evaluations, lambda e: e.node_name IN ('generate_answer_with_rag', 'generate_simple_response')), lambda e: e.overall_success) AS s,
         CASE WHEN list_contains(list_transform(evaluations, lambda e: e.routing_correct), false) THEN 'routing'
              WHEN list_contains(list_transform(evaluations, lambda e: e.document_relevance), false) THEN 'retrieval' ELSE 'none' END AS first_fault
  FROM turn_log),
g AS (SELECT graph_version, first_fault, COUNT(*) FILTER (WHERE list_contains(s, false)) AS failed, COUNT(*) FILTER (WHERE NOT list_contains(s, false)) AS passed
      FROM t WHERE list_contains(s, false) OR list_contains(s, true) GROUP BY ALL)
SELECT graph_version, first_fault, failed, passed, 100 * failed / (failed + passed) AS failure_pct,
       100 * failed / NULLIF(SUM(failed) OVER (PARTITION BY graph_version), 0) AS share_of_failures_pct
FROM g
