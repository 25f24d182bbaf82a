layouts AS (
  SELECT version, len(names) = 7 AS has_costs, starts_with(units, 'millis') AS mixed
  FROM (
    SELECT version, list_transform(cols, lambda c: trim(split_part(c, '(', 1))) AS names, split_part(cols[6], '(', 2) AS units
    FROM (SELECT version, string_split(replace(lower(header), ',revision,build_start,build_duration(hh:mm:ss)', ''), ',') AS cols
          FROM (SELECT version, header FROM versions UNION SELECT version, header FROM schema_registry))
  )
  WHERE version <> 3 AND names IN (['build', 'defect_category', 'test_case', 'test_approach', 'test_tool', 'runtime'],
                                   ['build', 'defect_category', 'test_case', 'test_approach', 'test_tool', 'runtime', 'costs'])
),
usual AS (
  SELECT test_case, test_approach, test_tool, quantile_cont(runtime_s, 0.5) AS m
  FROM measurement_log WHERE runtime_s IS NOT NULL AND NOT isnan(runtime_s) GROUP BY ALL
),
typed AS (
  SELECT c.*, l.has_costs, l.mixed, TRY_CAST(f[2] AS INTEGER) AS defect_category, TRY_CAST(f[3] AS BIGINT) AS test_case,
         TRY_CAST(f[4] AS INTEGER) AS test_approach, CASE WHEN f[5] NOT IN ('NA', '') THEN f[5] END AS test_tool,
         CASE WHEN NOT isnan(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS v,
         CASE WHEN NOT isnan(TRY_CAST(f[7] AS DOUBLE)) THEN TRY_CAST(f[7] AS DOUBLE) END AS own_cost
  FROM (SELECT *, string_split(line, ',') AS f FROM collected) c JOIN layouts l ON l.version = c.schema_version
),
timed AS (
  SELECT t.*, CASE WHEN t.mixed AND (u.m IS NULL OR t.v > 30 * greatest(u.m, 1)) THEN t.v / 1000 ELSE t.v END AS runtime_s
  FROM typed t LEFT JOIN usual u ON u.test_case IS NOT DISTINCT FROM t.test_case AND u.test_approach IS NOT DISTINCT FROM t.test_approach
                                AND u.test_tool IS NOT DISTINCT FROM t.test_tool
)
SELECT build, seq, schema_version, defect_category, test_case, test_approach, test_tool, runtime_s,
       CASE WHEN has_costs THEN own_cost WHEN test_approach IN (5, 6) AND runtime_s IS NOT NULL THEN
         CAST((SELECT ((sum(CAST(round(r.hourly_usd * 1000000) AS HUGEINT)
                          * greatest(r.min_billed_s, CAST(ceil(floor(timed.runtime_s) / r.increment_s) AS BIGINT) * r.increment_s))
                       + 18000) // 36000) / 100000.0 FROM rate_card r) AS DOUBLE) END AS cost_usd,
       revision, build_start, build_duration
FROM timed
