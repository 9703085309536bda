-- Share of turns whose key has evaluation rows and document rows, per day and version.
WITH k AS (SELECT run_id, thread_id, turn_index,
                  bool_or(coalesce(len(evaluations), 0) > 0) AS has_eval,
                  bool_or(coalesce(len(retrieved_docs), 0) > 0) AS has_docs
           FROM turn_log GROUP BY run_id, thread_id, turn_index),
t AS (SELECT CAST(timezone('UTC', l.timestamp_start) AS DATE) AS day, l.graph_version, k.has_eval, k.has_docs
      FROM turn_log l JOIN k ON l.run_id IS NOT DISTINCT FROM k.run_id AND l.thread_id IS NOT DISTINCT FROM k.thread_id
                             AND l.turn_index IS NOT DISTINCT FROM k.turn_index)
SELECT day, graph_version, COUNT(*) AS turns, COUNT(*) FILTER (WHERE has_eval) AS evaluated_turns,
       COUNT(*) FILTER (WHERE has_docs) AS turns_with_documents,
       ROUND(100.0 * COUNT(*) FILTER (WHERE has_eval) / COUNT(*), 2) AS evaluated_pct,
       ROUND(100.0 * COUNT(*) FILTER (WHERE has_docs) / COUNT(*), 2) AS documented_pct
FROM t GROUP BY day, graph_version
