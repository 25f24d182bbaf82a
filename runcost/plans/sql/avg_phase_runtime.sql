SELECT phase AS label, avg(runtime_s) AS avg_runtime_s FROM phases GROUP BY phase
