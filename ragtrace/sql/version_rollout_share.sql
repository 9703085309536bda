-- Daily share of turns per graph version.
WITH c AS (
  SELECT CAST(timezone('UTC', timestamp_start) AS DATE) AS day, graph_version, COUNT(*) AS turns
  FROM turn_log WHERE timestamp_start IS NOT NULL GROUP BY 1, 2)
SELECT day, graph_version, turns, ROUND(100.0 * turns / SUM(turns) OVER (PARTITION BY day), 2) AS share_pct FROM c
