-- Runs of consecutive days on which a version's overall success stayed below 80 percent.
WITH e AS (SELECT graph_version, CAST(timezone('UTC', u.e."timestamp") AS DATE) AS day, u.e.overall_success AS os
           FROM (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log) u
           WHERE graph_version IS NOT NULL AND u.e."timestamp" IS NOT NULL AND u.e.overall_success IS NOT NULL),
d AS (SELECT graph_version, day, 100.0 * COUNT(*) FILTER (WHERE os) / COUNT(*) AS pct FROM e GROUP BY 1, 2),
dips AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY graph_version ORDER BY day) AS INTEGER) AS island
         FROM d WHERE pct < 80)
SELECT graph_version, MIN(day) AS start_date, MAX(day) AS end_date, CAST(COUNT(*) AS INTEGER) AS days,
       ROUND(MIN(pct), 2) AS worst_pct
FROM dips GROUP BY graph_version, island
