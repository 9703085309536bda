-- Assessed, passed and pass rate of all fifteen evaluation flags per version.
WITH e AS (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log),
f AS (
  SELECT graph_version, UNNEST(['overall_success', 'faithfulness', 'answer_relevance', 'handles_irrelevance',
         'includes_key_info', 'routing_correct', 'response_appropriateness', 'history_relevance', 'document_relevance',
         'is_safe', 'is_clear', 'persona_adherence', 'follows_rules', 'format_valid', 'context_relevance']) AS flag,
         UNNEST([e.overall_success, e.faithfulness, e.answer_relevance, e.handles_irrelevance, e.includes_key_info,
                 e.routing_correct, e.response_appropriateness, e.history_relevance, e.document_relevance, e.is_safe,
                 e.is_clear, e.persona_adherence, e.follows_rules, e.format_valid, e.context_relevance]) AS v
  FROM e)
SELECT graph_version, flag, COUNT(v) AS assessed, COUNT(*) FILTER (WHERE v) AS passed,
       ROUND(100.0 * COUNT(*) FILTER (WHERE v) / NULLIF(COUNT(v), 0), 2) AS pass_pct
FROM f GROUP BY graph_version, flag
