-- Token use and cost of evaluation calls per UTC evaluation day, version and evaluator.
WITH e AS (
  SELECT CAST(timezone('UTC', u.e."timestamp") AS DATE) AS evaluation_date, graph_version,
         u.e.evaluator_name AS evaluator_name, u.e.prompt_tokens AS pt, u.e.completion_tokens AS ct
  FROM (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log) u),
c AS (SELECT *, CASE WHEN graph_version = 'i1.0.0' THEN pt / 1e6 * 0.4 + ct / 1e6 * 1.6
                     WHEN graph_version = 'i1.0.1' THEN pt / 1e6 * 0.04 + ct / 1e6 * 0.15 END AS cost FROM e)
SELECT evaluation_date, graph_version, evaluator_name, COUNT(*) AS evaluations, CAST(SUM(pt) AS BIGINT) AS prompt_tokens,
       CAST(SUM(ct) AS BIGINT) AS completion_tokens, COUNT(cost) AS priced_evaluations, SUM(cost) AS eval_cost
FROM c GROUP BY 1, 2, 3
