-- Per staging load: rows a strict high-water rule drops as late, tied or undated.
WITH loads AS (SELECT loaded_at, MAX(timestamp_start) AS load_max FROM turn_log GROUP BY loaded_at),
marks AS (SELECT loaded_at, MAX(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM loads)
SELECT t.loaded_at, m.mark, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE t.timestamp_start IS NULL) AS null_start_rows,
       COUNT(*) FILTER (WHERE t.timestamp_start < m.mark) AS late_rows,
       COUNT(*) FILTER (WHERE t.timestamp_start = m.mark) AS tied_rows,
       COUNT(*) FILTER (WHERE t.timestamp_start > m.mark OR (m.mark IS NULL AND t.timestamp_start IS NOT NULL)) AS accepted_rows,
       CASE WHEN COUNT(*) FILTER (WHERE t.timestamp_start < m.mark) > 0 THEN
         (epoch_us(m.mark) - epoch_us(MIN(t.timestamp_start) FILTER (WHERE t.timestamp_start < m.mark))) / 3600000000.0
       END AS max_late_hours
FROM turn_log t JOIN marks m ON m.loaded_at = t.loaded_at
GROUP BY t.loaded_at, m.mark
