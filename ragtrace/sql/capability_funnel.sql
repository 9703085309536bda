-- Four cumulative capability stages per version: entered, assessed, passed.
WITH e AS (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log),
s AS (
  SELECT graph_version,
         coalesce(e.overall_success, false) AS p1,
         (e.persona_adherence IS NOT NULL OR e.follows_rules IS NOT NULL OR e.format_valid IS NOT NULL) AS a2,
         coalesce(e.persona_adherence, true) AND coalesce(e.follows_rules, true) AND coalesce(e.format_valid, true) AS n2,
         (e.faithfulness IS NOT NULL OR e.answer_relevance IS NOT NULL OR e.context_relevance IS NOT NULL) AS a3,
         coalesce(e.faithfulness, true) AND coalesce(e.answer_relevance, true) AND coalesce(e.context_relevance, true) AS n3,
         (e.handles_irrelevance IS NOT NULL OR e.includes_key_info IS NOT NULL) AS a4,
         coalesce(e.handles_irrelevance, true) AND coalesce(e.includes_key_info, true) AS n4,
         e.overall_success IS NOT NULL AS a1
  FROM e),
c AS (
  SELECT graph_version, COUNT(*) AS e1, COUNT(*) FILTER (WHERE a1) AS s1, COUNT(*) FILTER (WHERE p1) AS p1,
         COUNT(*) FILTER (WHERE p1 AND a2) AS s2, COUNT(*) FILTER (WHERE p1 AND n2) AS p2,
         COUNT(*) FILTER (WHERE p1 AND n2 AND a3) AS s3, COUNT(*) FILTER (WHERE p1 AND n2 AND n3) AS p3,
         COUNT(*) FILTER (WHERE p1 AND n2 AND n3 AND a4) AS s4, COUNT(*) FILTER (WHERE p1 AND n2 AND n3 AND n4) AS p4
  FROM s GROUP BY graph_version)
SELECT graph_version, 1 AS stage, 'Base functionality' AS stage_name, e1 AS entered, s1 AS assessed, p1 AS passed,
       ROUND(100.0 * p1 / NULLIF(e1, 0), 2) AS cumulative_pass_pct FROM c
UNION ALL SELECT graph_version, 2, 'Behavioral compliance', p1, s2, p2, ROUND(100.0 * p2 / NULLIF(e1, 0), 2) FROM c
UNION ALL SELECT graph_version, 3, 'Content quality', p2, s3, p3, ROUND(100.0 * p3 / NULLIF(e1, 0), 2) FROM c
UNION ALL SELECT graph_version, 4, 'Advanced capabilities', p3, s4, p4, ROUND(100.0 * p4 / NULLIF(e1, 0), 2) FROM c
