-- Staged files holding exact repeated rows.
WITH c AS (SELECT *, COUNT(*) AS copies FROM turn_log GROUP BY ALL),
f AS (SELECT source_file, SUM(copies) AS rows, COUNT(*) AS distinct_rows FROM c GROUP BY source_file),
k AS (SELECT source_file, COUNT(*) AS repeated_keys FROM (
        SELECT source_file, run_id, thread_id, turn_index FROM turn_log GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1)
      GROUP BY source_file)
SELECT f.source_file, CAST(rows AS BIGINT) AS rows, distinct_rows, CAST(rows - distinct_rows AS BIGINT) AS repeated_rows,
       coalesce(k.repeated_keys, 0) AS repeated_keys
FROM f LEFT JOIN k ON k.source_file = f.source_file WHERE rows > distinct_rows
