-- Retrieved ids that are missing or name no catalog document.
WITH d AS (SELECT run_id, thread_id, turn_index, timestamp_start, u.d.metadata.id AS doc_id
           FROM (SELECT run_id, thread_id, turn_index, timestamp_start, UNNEST(retrieved_docs) AS d FROM turn_log) u)
SELECT doc_id, COUNT(*) AS retrievals, COUNT(DISTINCT (run_id, thread_id, turn_index)) AS distinct_turns,
       MIN(timestamp_start) AS first_seen, MAX(timestamp_start) AS last_seen
FROM d WHERE doc_id IS NULL OR doc_id NOT IN (SELECT doc_id FROM doc_catalog)
GROUP BY doc_id
