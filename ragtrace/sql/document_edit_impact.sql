-- Success of the RAG answers that used a document, before and after its last edit.
WITH u AS (
  SELECT timestamp_start AS t, unnest(list_distinct(list_transform(retrieved_docs, lambda d: d.metadata.id))) AS doc_id,
         list_filter(evaluations, lambda e: e.node_name = 'generate_answer_with_rag' AND e.overall_success IS NOT NULL) AS answers
  FROM turn_log WHERE timestamp_start IS NOT NULL),
g AS (
  SELECT doc_id, updated_at, t < updated_at AS old, COUNT(*) AS turns, CAST(COALESCE(SUM(len(answers)), 0) AS BIGINT) AS judged,
         SUM(len(list_filter(answers, lambda e: e.overall_success))) AS passed
  FROM u JOIN doc_catalog USING (doc_id) GROUP BY ALL)
SELECT b.doc_id, b.updated_at, b.turns AS before_turns, a.turns AS after_turns, b.judged AS before_judged, a.judged AS after_judged,
       100 * b.passed / b.judged AS before_success_pct, 100 * a.passed / a.judged AS after_success_pct,
       100 * a.passed / a.judged - 100 * b.passed / b.judged AS success_pct_change
FROM g b JOIN g a ON a.doc_id = b.doc_id AND b.old AND NOT a.old WHERE b.judged > 0 AND a.judged > 0
