-- Success and graph latency of two versions on every question that both have answered.
WITH t AS (
  SELECT trim(regexp_replace(lower(query), '[\s\p{Z}\x0b\x1c-\x1f\x{85}]+', ' ', 'g')) AS normalized_query, graph_version, graph_latency_ms / 1000 AS latency,
         len(list_filter(evaluations, lambda e: e.overall_success IS NOT NULL)) AS judged, len(list_filter(evaluations, lambda e: e.overall_success)) AS passed
  FROM turn_log WHERE query IS NOT NULL),
g AS (SELECT normalized_query, graph_version AS v, COUNT(*) AS turns, CAST(COALESCE(SUM(judged), 0) AS BIGINT) AS judged, SUM(passed) AS passed, AVG(latency) AS latency
      FROM t WHERE graph_version IN ('i1.0.0', 'i1.0.1') GROUP BY 1, 2)
SELECT normalized_query, b.turns AS baseline_turns, c.turns AS candidate_turns, b.judged AS baseline_judged, c.judged AS candidate_judged,
       100 * b.passed / NULLIF(b.judged, 0) AS baseline_success_pct, 100 * c.passed / NULLIF(c.judged, 0) AS candidate_success_pct,
       100 * c.passed / NULLIF(c.judged, 0) - 100 * b.passed / NULLIF(b.judged, 0) AS success_pct_change,
       b.latency AS baseline_avg_graph_latency_s, c.latency AS candidate_avg_graph_latency_s
FROM (FROM g WHERE v = 'i1.0.0') b JOIN (FROM g WHERE v = 'i1.0.1') c USING (normalized_query)
