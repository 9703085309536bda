-- Graph-latency histogram per version in doubling millisecond buckets.
WITH t AS (SELECT graph_version, graph_latency_ms AS v,
                  CASE WHEN graph_latency_ms >= 1 THEN CAST(floor(log2(graph_latency_ms)) AS INTEGER) + 1 END AS g
           FROM turn_log WHERE graph_latency_ms IS NOT NULL),
b AS (SELECT graph_version,
             CASE WHEN v < 1 THEN 0
                  WHEN pow(2.0, g - 1) > v THEN g - 1
                  WHEN pow(2.0, g) <= v THEN g + 1
                  ELSE g END AS bucket
      FROM t),
c AS (SELECT graph_version, bucket, COUNT(*) AS turns FROM b GROUP BY 1, 2)
SELECT graph_version, CAST(bucket AS INTEGER) AS bucket, CASE WHEN bucket = 0 THEN NULL ELSE pow(2.0, bucket - 1) END AS lower_ms,
       turns, ROUND(100.0 * turns / SUM(turns) OVER (PARTITION BY graph_version), 2) AS share_pct
FROM c
