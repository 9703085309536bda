-- How many (run, thread) conversations reach each number of distinct turns.
WITH d AS (
  SELECT run_id, thread_id, COUNT(DISTINCT turn_index) AS depth FROM turn_log
  WHERE run_id IS NOT NULL AND thread_id IS NOT NULL AND turn_index IS NOT NULL GROUP BY 1, 2),
c AS (SELECT depth, COUNT(*) AS conversations FROM d GROUP BY depth)
SELECT depth, conversations, ROUND(100.0 * conversations / SUM(conversations) OVER (), 2) AS share_pct FROM c
