-- The ten slowest distinct turns of each UTC day.
WITH t AS (SELECT DISTINCT run_id, thread_id, turn_index, graph_version, timestamp_start, total_latency_ms
           FROM turn_log WHERE timestamp_start IS NOT NULL AND total_latency_ms IS NOT NULL),
r AS (SELECT *, CAST(timezone('UTC', timestamp_start) AS DATE) AS day,
             ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', timestamp_start) AS DATE)
                                ORDER BY total_latency_ms DESC, run_id ASC NULLS LAST, thread_id ASC NULLS LAST,
                                         turn_index ASC NULLS LAST) AS rank
      FROM t)
SELECT day, CAST(rank AS INTEGER) AS rank, run_id, thread_id, turn_index + 1 AS turn_index, graph_version,
       timestamp_start, total_latency_ms
FROM r WHERE rank <= 10
