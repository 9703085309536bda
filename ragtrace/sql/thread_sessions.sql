-- Threads split into sessions at gaps of more than thirty minutes between turn starts.
WITH t AS (SELECT DISTINCT thread_id, run_id, turn_index, timestamp_start FROM turn_log
           WHERE thread_id IS NOT NULL AND timestamp_start IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(timestamp_start) OVER w IS NULL
                       OR epoch_us(timestamp_start) - epoch_us(LAG(timestamp_start) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
      FROM t WINDOW w AS (PARTITION BY thread_id ORDER BY timestamp_start)),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY thread_id ORDER BY timestamp_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT thread_id, MIN(timestamp_start) AS session_start, MAX(timestamp_start) AS session_end, COUNT(*) AS turns,
       COUNT(DISTINCT run_id) AS runs, (epoch_us(MAX(timestamp_start)) - epoch_us(MIN(timestamp_start))) / 1000000.0 AS duration_s
FROM s GROUP BY thread_id, session
