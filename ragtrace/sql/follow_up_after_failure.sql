-- What users do after an answer, per graph version and outcome of the answer.
WITH t AS (
  SELECT run_id, thread_id, turn_index, graph_version, trim(regexp_replace(lower(query), '[\s\p{Z}\x0b\x1c-\x1f\x{85}]+', ' ', 'g')) AS q,
         list_transform(list_filter(evaluations, lambda e: e.node_name IN ('generate_answer_with_rag', 'generate_simple_response')), lambda e: e.overall_success) AS s
  FROM turn_log WHERE run_id IS NOT NULL AND thread_id IS NOT NULL AND turn_index IS NOT NULL),
r AS (
  SELECT graph_version, CASE WHEN list_contains(s, false) THEN 'failed' WHEN list_contains(s, true) THEN 'passed' ELSE 'unjudged' END AS outcome,
         EXISTS (FROM t n WHERE n.run_id = t.run_id AND n.thread_id = t.thread_id AND n.turn_index = t.turn_index + 1) AS followed,
         EXISTS (FROM t n WHERE n.run_id = t.run_id AND n.thread_id = t.thread_id AND n.turn_index = t.turn_index + 1 AND n.q = t.q) AS again
  FROM t)
SELECT graph_version, outcome, COUNT(*) AS turns, COUNT(*) FILTER (WHERE NOT followed) AS ended, COUNT(*) FILTER (WHERE again) AS repeated,
       COUNT(*) FILTER (WHERE followed AND NOT again) AS moved_on
FROM r GROUP BY graph_version, outcome
