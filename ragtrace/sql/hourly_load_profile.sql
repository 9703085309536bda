-- Turns, mean total latency and slow share per version, ISO weekday and UTC hour.
WITH t AS (SELECT graph_version, CAST(isodow(timezone('UTC', timestamp_start)) AS INTEGER) AS weekday,
                  CAST(hour(timezone('UTC', timestamp_start)) AS INTEGER) AS hour, total_latency_ms
           FROM turn_log WHERE timestamp_start IS NOT NULL)
SELECT graph_version, weekday, hour, COUNT(*) AS turns, AVG(total_latency_ms / 1000.0) AS avg_total_latency_s,
       ROUND(100.0 * COUNT(*) FILTER (WHERE total_latency_ms > 30000) / NULLIF(COUNT(total_latency_ms), 0), 2) AS slow_pct
FROM t GROUP BY 1, 2, 3
