-- Conversations whose staged turn numbers skip values.
SELECT run_id, thread_id, MAX(turn_index) + 1 AS max_turn_index, COUNT(DISTINCT turn_index) AS turns_present,
       MAX(turn_index) + 1 - COUNT(DISTINCT turn_index) AS missing_count
FROM turn_log WHERE run_id IS NOT NULL AND thread_id IS NOT NULL AND turn_index IS NOT NULL
GROUP BY run_id, thread_id HAVING MAX(turn_index) + 1 - COUNT(DISTINCT turn_index) > 0
