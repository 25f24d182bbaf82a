SELECT label, CAST(row_number() OVER (ORDER BY first_case NULLS FIRST, label) AS INTEGER) AS ord,
       mean, median, q1, q3, q3 - q1 AS iqr, min, max, std
FROM (
  SELECT label, min(test_case) AS first_case, avg(cost_usd) AS mean, quantile_cont(cost_usd, 0.5) AS median,
         quantile_cont(cost_usd, 0.25) AS q1, quantile_cont(cost_usd, 0.75) AS q3, min(cost_usd) AS min,
         max(cost_usd) AS max, stddev_samp(cost_usd) AS std
  FROM cost_labeled GROUP BY label
)
