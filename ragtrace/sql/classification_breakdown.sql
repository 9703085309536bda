-- Classification counts and shares per version and node.
WITH e AS (SELECT graph_version, u.e.node_name AS node_name, u.e.classification AS classification
           FROM (SELECT graph_version, UNNEST(evaluations) AS e FROM turn_log) u),
c AS (SELECT graph_version, node_name, classification, COUNT(*) AS evaluations FROM e GROUP BY 1, 2, 3)
SELECT graph_version, node_name, classification, evaluations,
       ROUND(100.0 * evaluations / SUM(evaluations) OVER (PARTITION BY graph_version, node_name), 2) AS share_pct
FROM c
