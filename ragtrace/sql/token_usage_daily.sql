-- Daily token use per version from turn totals and evaluation elements.
WITH t AS (
  SELECT CAST(timezone('UTC', timestamp_start) AS DATE) AS day, graph_version,
         graph_total_prompt_tokens, graph_total_completion_tokens, eval_total_prompt_tokens, eval_total_completion_tokens,
         list_sum([x.prompt_tokens FOR x IN coalesce(evaluations, []) IF x.prompt_tokens IS NOT NULL]) AS ep,
         list_sum([x.completion_tokens FOR x IN coalesce(evaluations, []) IF x.completion_tokens IS NOT NULL]) AS ec
  FROM turn_log)
SELECT day, graph_version, COUNT(*) AS turns,
       CAST(SUM(graph_total_prompt_tokens) AS BIGINT) AS graph_prompt_tokens,
       CAST(SUM(graph_total_completion_tokens) AS BIGINT) AS graph_completion_tokens,
       CAST(SUM(eval_total_prompt_tokens) AS BIGINT) AS eval_prompt_tokens,
       CAST(SUM(eval_total_completion_tokens) AS BIGINT) AS eval_completion_tokens,
       CAST(SUM(ep) AS BIGINT) AS element_prompt_tokens, CAST(SUM(ec) AS BIGINT) AS element_completion_tokens
FROM t GROUP BY day, graph_version
