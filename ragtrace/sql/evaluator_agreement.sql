-- Agreement on overall success between two evaluators of the same node within one staged row.
WITH rows AS (SELECT ROW_NUMBER() OVER () AS rid, evaluations FROM turn_log),
e AS (SELECT rid, UNNEST(evaluations) AS e FROM rows),
f AS (SELECT rid, e.node_name AS node, e.evaluator_name AS ev, e.overall_success AS os FROM e)
SELECT a.node AS node_name, a.ev AS evaluator_a, b.ev AS evaluator_b, COUNT(*) AS pairs,
       COUNT(*) FILTER (WHERE a.os IS NOT NULL AND b.os IS NOT NULL) AS judged,
       COUNT(*) FILTER (WHERE a.os IS NOT NULL AND b.os IS NOT NULL AND a.os = b.os) AS agreed,
       ROUND(100.0 * COUNT(*) FILTER (WHERE a.os IS NOT NULL AND b.os IS NOT NULL AND a.os = b.os)
             / NULLIF(COUNT(*) FILTER (WHERE a.os IS NOT NULL AND b.os IS NOT NULL), 0), 2) AS agreement_pct
FROM f a JOIN f b ON a.rid = b.rid AND a.node = b.node AND a.ev < b.ev
WHERE a.node IS NOT NULL
GROUP BY 1, 2, 3
