-- Per staging load: staged rows and the child rows the facts must gain.
SELECT loaded_at, COUNT(*) AS staged_rows,
       COUNT(*) FILTER (WHERE run_id IS NULL OR thread_id IS NULL OR turn_index IS NULL) AS null_key_rows,
       COUNT(*) FILTER (WHERE timestamp_start IS NULL) AS null_start_rows,
       CAST(SUM(coalesce(len(evaluations), 0)) AS BIGINT) AS evaluation_rows,
       CAST(SUM(coalesce(len(retrieved_docs), 0)) AS BIGINT) AS document_rows,
       COUNT(DISTINCT source_file) AS files
FROM turn_log GROUP BY loaded_at
