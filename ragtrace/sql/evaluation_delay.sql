-- Delay from a turn's end to each evaluation, per evaluator.
WITH e AS (
  SELECT u.e.evaluator_name AS evaluator_name,
         (epoch_us(u.e."timestamp") - epoch_us(timestamp_end)) / 1000000.0 AS delay_s,
         CAST(timezone('UTC', u.e."timestamp") AS DATE) > CAST(timezone('UTC', timestamp_start) AS DATE) AS next_day
  FROM (SELECT timestamp_start, timestamp_end, UNNEST(evaluations) AS e FROM turn_log) u),
r AS (SELECT evaluator_name, delay_s, ROW_NUMBER() OVER (PARTITION BY evaluator_name ORDER BY delay_s) AS rn,
             COUNT(*) OVER (PARTITION BY evaluator_name) AS n FROM e WHERE delay_s IS NOT NULL),
p AS (SELECT evaluator_name, MAX(delay_s) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_s,
             MAX(delay_s) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90_s,
             MAX(delay_s) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99_s FROM r GROUP BY evaluator_name),
b AS (SELECT evaluator_name, COUNT(*) AS evaluations, COUNT(delay_s) AS timed, MAX(delay_s) AS max_s,
             COUNT(*) FILTER (WHERE delay_s < 0) AS negative, COUNT(*) FILTER (WHERE next_day) AS next_day
      FROM e GROUP BY evaluator_name)
SELECT b.evaluator_name, evaluations, timed, p50_s, p90_s, p99_s, max_s, negative, next_day
FROM b LEFT JOIN p ON p.evaluator_name IS NOT DISTINCT FROM b.evaluator_name
