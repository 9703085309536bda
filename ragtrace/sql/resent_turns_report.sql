-- Turns that arrived in more than one load, and what changed.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, COUNT(DISTINCT loaded_at) AS loads,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT timestamp_start) + MAX(CASE WHEN timestamp_start IS NULL THEN 1 ELSE 0 END) > 1 AS start_changed,
       COUNT(DISTINCT response) + MAX(CASE WHEN response IS NULL THEN 1 ELSE 0 END) > 1 AS response_changed
FROM turn_log WHERE run_id IS NOT NULL AND thread_id IS NOT NULL AND turn_index IS NOT NULL
GROUP BY run_id, thread_id, turn_index HAVING COUNT(DISTINCT loaded_at) >= 2
