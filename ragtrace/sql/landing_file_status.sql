-- Status of every landing file from its load and archive events.
WITH landed AS (SELECT file_name, COUNT(*) AS landed_lines FROM landing_lines GROUP BY file_name),
ev AS (SELECT file_name, COUNT(*) AS events, MAX(event_at) AS last_event_at,
              bool_or(event = 'archived') AS archived, bool_or(event = 'loaded') AS loaded, bool_or(event = 'failed') AS failed,
              arg_max(line_count, event_at) FILTER (WHERE event = 'loaded') AS loaded_lines
       FROM archive_log GROUP BY file_name),
f AS (SELECT file_name FROM landed UNION SELECT file_name FROM ev)
SELECT f.file_name,
       CASE WHEN ev.archived THEN 'done' WHEN ev.loaded THEN 'interrupted' WHEN ev.failed THEN 'failed' ELSE 'pending' END AS status,
       coalesce(ev.events, 0) AS events, ev.last_event_at, ev.loaded_lines, coalesce(landed.landed_lines, 0) AS landed_lines,
       coalesce(ev.loaded_lines IS NOT NULL AND ev.loaded_lines <> coalesce(landed.landed_lines, 0), false) AS count_mismatch
FROM f LEFT JOIN landed ON landed.file_name = f.file_name LEFT JOIN ev ON ev.file_name = f.file_name
