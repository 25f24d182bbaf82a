SELECT line_no, build, runtime_s,
       CASE WHEN clean_s IS NOT NULL THEN
         CAST((SELECT ((sum(CAST(round(r.hourly_usd * 1000000) AS HUGEINT)
                          * greatest(r.min_billed_s, CAST(ceil(floor(m.clean_s) / r.increment_s) AS BIGINT) * r.increment_s))
                       + 18000) // 36000) / 100000.0
               FROM rate_card r) AS DOUBLE) END AS cost_usd
FROM (SELECT line_no, build, runtime_s, CASE WHEN NOT isnan(runtime_s) THEN runtime_s END AS clean_s
      FROM measurement_log WHERE test_approach IN (5, 6)) m
