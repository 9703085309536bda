-- Change of every flag's pass rate between two versions, with a 95% interval over threads.
WITH e AS (SELECT thread_id, graph_version = 'i1.0.1' AS new, unnest(evaluations) AS e FROM turn_log WHERE thread_id IS NOT NULL AND graph_version IN ('i1.0.0', 'i1.0.1')),
f AS (
  SELECT thread_id, new, flag, ok FROM (
    SELECT thread_id, new, e.overall_success, e.faithfulness, e.answer_relevance, e.handles_irrelevance, e.includes_key_info, e.routing_correct,
           e.response_appropriateness, e.history_relevance, e.document_relevance, e.is_safe, e.is_clear, e.persona_adherence, e.follows_rules, e.format_valid, e.context_relevance
    FROM e) UNPIVOT (ok FOR flag IN (COLUMNS(* EXCLUDE (thread_id, new))))),
t AS (SELECT flag, thread_id, COUNT(*) FILTER (WHERE NOT new) AS nb, COUNT(*) FILTER (WHERE NOT new AND ok) AS tb, COUNT(*) FILTER (WHERE new) AS nc, COUNT(*) FILTER (WHERE new AND ok) AS tc
      FROM f GROUP BY ALL),
a AS (SELECT flag, COUNT(*) AS k, SUM(nb)::DOUBLE AS b, SUM(tb) / SUM(nb) AS sb, SUM(nc)::DOUBLE AS c, SUM(tc) / SUM(nc) AS sc FROM t GROUP BY flag HAVING SUM(nb) > 0 AND SUM(nc) > 0),
s AS (SELECT flag, SUM(((tc - sc * nc) / c - (tb - sb * nb) / b) ** 2) AS u FROM t JOIN a USING (flag) GROUP BY flag)
SELECT flag, b::BIGINT AS baseline_judged, c::BIGINT AS candidate_judged, 100 * sb AS baseline_pct, 100 * sc AS candidate_pct, 100 * sc - 100 * sb AS change,
       100 * sc - 100 * sb - 196 * sqrt(k / NULLIF(k - 1, 0) * u) AS low, 100 * sc - 100 * sb + 196 * sqrt(k / NULLIF(k - 1, 0) * u) AS high
FROM a JOIN s USING (flag)
