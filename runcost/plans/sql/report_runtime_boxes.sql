quart AS (
  SELECT panel, label, quantile_cont(runtime_s, 0.25) AS q1, quantile_cont(runtime_s, 0.5) AS median,
         quantile_cont(runtime_s, 0.75) AS q3
  FROM runtime_panels WHERE runtime_s IS NOT NULL AND panel <> 'dynamic_stages' GROUP BY panel, label
)
SELECT q.panel, q.label, q.q1, q.median, q.q3,
       min(p.runtime_s) FILTER (WHERE p.runtime_s >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(p.runtime_s) FILTER (WHERE p.runtime_s <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       coalesce(list_sort(list(p.runtime_s) FILTER (WHERE p.runtime_s < q.q1 - 1.5 * (q.q3 - q.q1)
                                                    OR p.runtime_s > q.q3 + 1.5 * (q.q3 - q.q1))), CAST([] AS DOUBLE[])) AS outliers
FROM quart q JOIN runtime_panels p ON p.panel = q.panel AND p.label IS NOT DISTINCT FROM q.label AND p.runtime_s IS NOT NULL
GROUP BY q.panel, q.label, q.q1, q.median, q.q3
