quart AS (
  SELECT panel, label, quantile_cont(cost_usd, 0.25) AS q1, quantile_cont(cost_usd, 0.5) AS median,
         quantile_cont(cost_usd, 0.75) AS q3
  FROM cost_labeled WHERE cost_usd IS NOT NULL GROUP BY panel, label
)
SELECT q.panel, q.label, q.q1, q.median, q.q3,
       min(c.cost_usd) FILTER (WHERE c.cost_usd >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(c.cost_usd) FILTER (WHERE c.cost_usd <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       coalesce(list_sort(list(c.cost_usd) FILTER (WHERE c.cost_usd < q.q1 - 1.5 * (q.q3 - q.q1)
                                                   OR c.cost_usd > q.q3 + 1.5 * (q.q3 - q.q1))), CAST([] AS DOUBLE[])) AS outliers
FROM quart q JOIN cost_labeled c ON c.panel = q.panel AND c.label IS NOT DISTINCT FROM q.label AND c.cost_usd IS NOT NULL
GROUP BY q.panel, q.label, q.q1, q.median, q.q3
