-- Shared views of the merged log, written in plain window-and-group SQL for DuckDB.
-- log: normalized rows; scanned: position, completeness and the running apply count;
-- segments: the first destroy after each apply; tagged: cycle membership;
-- cycles: priced summaries; folded / appended: the log with cycles collapsed or added.
log AS (
  SELECT line_no, build,
         CAST(coalesce(defect_category, -1) AS INTEGER) AS defect_category,
         CAST(coalesce(test_case, -1) AS BIGINT) AS test_case,
         test_approach, test_tool,
         CASE WHEN NOT isnan(runtime_s) THEN runtime_s END AS runtime_s,
         cost_usd, revision, build_start, build_duration
  FROM measurement_log
),
scanned AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY build ORDER BY line_no) AS INTEGER) AS seq,
         bool_or(test_case = 14) OVER (PARTITION BY build) AS complete,
         sum(CASE WHEN test_tool = 'terraform apply' THEN 1 ELSE 0 END)
           OVER (PARTITION BY build ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_cnt
  FROM log
),
segments AS (
  SELECT build, a_cnt, min(CASE WHEN test_tool = 'terraform destroy' THEN line_no END) AS first_destroy
  FROM scanned WHERE a_cnt > 0 GROUP BY build, a_cnt
),
tagged AS (
  SELECT s.*,
         CASE WHEN s.a_cnt > 0 AND (g.first_destroy IS NULL OR s.line_no <= g.first_destroy)
              THEN CAST(s.a_cnt AS INTEGER) END AS cycle_no,
         CASE WHEN s.a_cnt > 0 AND (g.first_destroy IS NULL OR s.line_no <= g.first_destroy)
              THEN g.first_destroy IS NOT NULL END AS closed,
         CASE WHEN s.test_tool = 'terraform apply' THEN 'apply'
              WHEN s.line_no = g.first_destroy THEN 'destroy' ELSE 'inner' END AS cycle_role
  FROM scanned s LEFT JOIN segments g ON s.build = g.build AND s.a_cnt = g.a_cnt
),
cycle_summaries AS (
  SELECT build, cycle_no, bool_or(complete) AS complete,
         min(line_no) AS apply_line_no, max(line_no) AS destroy_line_no,
         coalesce(list_sort(list(test_case) FILTER (WHERE cycle_role = 'inner' AND test_case <> -1)), CAST([] AS BIGINT[])) AS test_cases,
         count(*) FILTER (WHERE cycle_role = 'inner') AS n_inner,
         min(defect_category) FILTER (WHERE cycle_role = 'inner') AS cat_lo,
         max(defect_category) FILTER (WHERE cycle_role = 'inner') AS cat_hi,
         CASE WHEN count(runtime_s) = count(*) THEN sum(runtime_s) END AS runtime_s,
         CASE WHEN count(cost_usd) = count(*) THEN sum(cost_usd) END AS stored_cost_usd,
         arg_min_null(revision, line_no) AS revision,
         arg_min_null(build_start, line_no) AS build_start,
         arg_min_null(build_duration, line_no) AS build_duration
  FROM tagged WHERE closed GROUP BY build, cycle_no
),
cycles AS (
  SELECT build, cycle_no, complete, apply_line_no, destroy_line_no, test_cases,
         CASE WHEN len(test_cases) = 0 THEN CAST(-1 AS BIGINT)
              ELSE TRY_CAST(array_to_string(test_cases, '') AS BIGINT) END AS test_case,
         CAST(CASE WHEN n_inner > 0 AND cat_lo = cat_hi THEN cat_lo ELSE -1 END AS INTEGER) AS defect_category,
         runtime_s,
         CASE WHEN runtime_s IS NOT NULL THEN
           (SELECT ((sum(CAST(round(r.hourly_usd * 1000000) AS HUGEINT)
                        * greatest(r.min_billed_s, CAST(ceil(floor(cycle_summaries.runtime_s) / r.increment_s) AS BIGINT) * r.increment_s))
                     + 18000) // 36000) / 100000.0
            FROM rate_card r) END AS cost_usd,
         stored_cost_usd, revision, build_start, build_duration
  FROM cycle_summaries
),
folded AS (
  SELECT line_no, false AS is_cycle, build, complete, defect_category, test_case, CAST(NULL AS BIGINT[]) AS test_cases,
         test_approach, test_tool, runtime_s, cost_usd, revision, build_start, build_duration
  FROM tagged WHERE NOT coalesce(closed, false)
  UNION ALL
  SELECT apply_line_no, true, build, complete, defect_category, test_case, test_cases,
         5, 'terraform test', runtime_s, CAST(cost_usd AS DOUBLE), revision, build_start, build_duration
  FROM cycles
),
appended AS (
  SELECT line_no, false AS is_cycle, build, complete, defect_category, test_case, CAST(NULL AS BIGINT[]) AS test_cases,
         test_approach, test_tool, runtime_s, cost_usd, revision, build_start, build_duration
  FROM tagged
  UNION ALL
  SELECT destroy_line_no, true, build, complete, defect_category, test_case, test_cases,
         5, 'terraform test', runtime_s, CAST(cost_usd AS DOUBLE), revision, build_start, build_duration
  FROM cycles
),
static_cases AS (
  SELECT * FROM log WHERE test_case <> -1 AND test_approach IN (1, 2, 3, 4) AND build > 140
),
dynamic_net AS (
  SELECT * FROM log WHERE test_case <> -1 AND test_approach IN (5, 6) AND runtime_s <= 60
),
standalone AS (
  SELECT * FROM folded WHERE complete AND test_approach IN (5, 6) AND runtime_s > 60
),
phases AS (
  SELECT *, CASE WHEN test_tool = 'terraform apply' THEN 'deploy' ELSE 'destroy' END AS phase
  FROM scanned WHERE complete AND test_tool IN ('terraform apply', 'terraform destroy')
),
static_stages AS (
  SELECT * FROM log WHERE runtime_s IS NOT NULL AND test_approach IN (1, 2, 3, 4) AND build > 140
),
dynamic_stages AS (
  SELECT * FROM folded WHERE complete AND runtime_s IS NOT NULL AND test_approach IN (5, 6)
),
dynamic_costs AS (
  SELECT * FROM appended WHERE complete AND test_approach IN (5, 6) AND test_case IS DISTINCT FROM -1
),
case_rows AS (
  SELECT 1 AS cohort, line_no, build, test_case, test_approach, runtime_s, cost_usd, false AS is_cycle, CAST(NULL AS BIGINT[]) AS test_cases FROM static_cases
  UNION ALL
  SELECT 2, line_no, build, test_case, test_approach, runtime_s, cost_usd, false, CAST(NULL AS BIGINT[]) FROM dynamic_net
  UNION ALL
  SELECT 3, line_no, build, test_case, test_approach, runtime_s, cost_usd, is_cycle, test_cases FROM standalone
),
case_labeled AS (
  SELECT *, 'TC' || id_text || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS label
  FROM (
    SELECT *,
           CASE WHEN is_cycle THEN CASE WHEN len(test_cases) > 0 THEN array_to_string(test_cases, ',') ELSE '-1' END
                WHEN length(CAST(test_case AS VARCHAR)) > 2 THEN array_to_string(string_split(CAST(test_case AS VARCHAR), ''), ',')
                ELSE CAST(test_case AS VARCHAR) END AS id_text
    FROM case_rows
  )
),
stage_totals AS (
  SELECT part, build, test_approach, test_tool, sum(runtime_s) AS runtime_s,
         test_tool || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS label
  FROM (
    SELECT 1 AS part, build, test_approach, test_tool, runtime_s FROM static_stages
    UNION ALL
    SELECT 2, build, test_approach, test_tool, runtime_s FROM dynamic_stages
  )
  GROUP BY part, build, test_approach, test_tool
),
cost_labeled AS (
  SELECT *, 'TC' || CASE WHEN is_cycle THEN CASE WHEN len(test_cases) > 0 THEN array_to_string(test_cases, ',') ELSE '-1' END
                         WHEN length(CAST(test_case AS VARCHAR)) > 2 THEN array_to_string(string_split(CAST(test_case AS VARCHAR), ''), ',')
                         ELSE CAST(test_case AS VARCHAR) END AS label,
         CASE WHEN test_case IN (4, 7, 9) THEN 'net' ELSE 'complete' END AS panel
  FROM dynamic_costs
),
runtime_panels AS (
  SELECT 'static_cases' AS panel, label, build, line_no, CAST(NULL AS INTEGER) AS stage_approach, CAST(NULL AS VARCHAR) AS stage_tool, runtime_s FROM case_labeled WHERE cohort = 1
  UNION ALL SELECT 'dynamic_net', label, build, line_no, NULL, NULL, runtime_s FROM case_labeled WHERE cohort = 2
  UNION ALL SELECT 'standalone_phases', label, build, line_no, NULL, NULL, runtime_s FROM case_labeled WHERE cohort = 3
  UNION ALL SELECT 'standalone_phases', phase, build, line_no, NULL, NULL, runtime_s FROM phases
  UNION ALL SELECT CASE WHEN part = 1 THEN 'static_stages' ELSE 'dynamic_stages' END, label, build, CAST(NULL AS BIGINT), test_approach, test_tool, runtime_s FROM stage_totals
),
case_values AS (
  SELECT cohort, test_approach AS k1, test_case AS k2, label, runtime_s FROM case_labeled
  UNION ALL
  SELECT 4, CASE WHEN phase = 'deploy' THEN 0 ELSE 1 END, CAST(NULL AS BIGINT), phase, runtime_s FROM phases
),
case_firsts AS (
  SELECT label, cohort, k1, k2 FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY cohort, k1 NULLS FIRST, k2 NULLS FIRST) AS rn FROM case_values
  ) WHERE rn = 1
),
case_distribution AS (
  SELECT v.label, CAST(row_number() OVER (ORDER BY f.cohort, f.k1 NULLS FIRST, f.k2 NULLS FIRST, v.label) AS INTEGER) AS ord,
       v.mean, v.median, v.q1, v.q3, v.q3 - v.q1 AS iqr, v.min, v.max, v.std
FROM (
  SELECT label, avg(runtime_s) AS mean, quantile_cont(runtime_s, 0.5) AS median, quantile_cont(runtime_s, 0.25) AS q1,
         quantile_cont(runtime_s, 0.75) AS q3, min(runtime_s) AS min, max(runtime_s) AS max, stddev_samp(runtime_s) AS std
  FROM case_values GROUP BY label
) v JOIN case_firsts f ON v.label IS NOT DISTINCT FROM f.label
),
measurement_files AS (
  SELECT build,
         regexp_replace(replace(pieces[1], chr(13), ''), '^\s+|\s+$', '', 'g') AS header,
         CAST(len(pieces) - 1 - CASE WHEN len(pieces) > 1 AND pieces[len(pieces)] = '' THEN 1 ELSE 0 END AS INTEGER) AS entries,
         pieces
  FROM (
    SELECT TRY_CAST(regexp_extract(path, '(?:^|/)builds/([0-9]+)/archive/measurements\.csv$', 1) AS BIGINT) AS build,
           string_split(body, chr(10)) AS pieces
    FROM archive_files WHERE regexp_matches(path, '(?:^|/)builds/([0-9]+)/archive/measurements\.csv$')
  )
),
archive_lines AS (
  SELECT build, CAST(i AS INTEGER) AS seq, header, replace(pieces[i + 1], chr(13), '') AS line
  FROM (SELECT build, header, pieces, unnest(generate_series(1, entries)) AS i FROM measurement_files WHERE entries > 0)
),
raw_records AS (
  SELECT TRY_CAST(regexp_extract(path, '(?:^|/)builds/([0-9]+)/build\.xml$', 1) AS BIGINT) AS build,
         NULLIF(regexp_extract(body, '<result>([A-Z]*)</result>', 1), '') AS result,
         NULLIF(regexp_extract(body, '<sha1>([a-z0-9]*)</sha1>', 1), '') AS sha1,
         TRY_CAST(NULLIF(regexp_extract(body, '<startTime>([0-9]*)</startTime>', 1), '') AS BIGINT) AS start_ms,
         TRY_CAST(NULLIF(regexp_extract(body, '<duration>([0-9]*)</duration>', 1), '') AS BIGINT) AS duration_ms
  FROM build_records WHERE regexp_matches(path, '(?:^|/)builds/([0-9]+)/build\.xml$')
),
dimension AS (
  SELECT build, result, substr(sha1, 1, 7) AS revision,
         CAST(strftime(make_timestamp(start_ms * 1000), '%Y%m%d%H%M%S') AS BIGINT) AS build_start,
         CASE WHEN duration_ms IS NOT NULL THEN
           printf('%02d:%02d:%02d', ((duration_ms + 500) // 1000) // 3600,
                  (((duration_ms + 500) // 1000) % 3600) // 60, ((duration_ms + 500) // 1000) % 60) END AS build_duration
  FROM raw_records
),
folders AS (
  SELECT DISTINCT build FROM (
    SELECT TRY_CAST(regexp_extract(path, '(?:^|/)builds/([0-9]+)/', 1) AS BIGINT) AS build FROM archive_files
    UNION ALL
    SELECT TRY_CAST(regexp_extract(path, '(?:^|/)builds/([0-9]+)/', 1) AS BIGINT) FROM build_records
  ) WHERE build IS NOT NULL
),
line_fields AS (
  SELECT build, seq, line, string_split(line, ',') AS f,
         starts_with(line, CAST(build AS VARCHAR) || ',') AS own
  FROM archive_lines
),
renumbered AS (
  SELECT *,
         CASE WHEN new_case IS NOT NULL
              THEN f[1] || ',' || f[2] || ',' || new_case || substr(line, len(f[1]) + len(f[2]) + len(f[3]) + 3)
              ELSE line END AS new_line,
         coalesce(f[6] = '0' AND NOT coalesce(ends_with(f[5], 'fmt'), false), false) AS zero
  FROM (
    SELECT *,
           CASE WHEN f[2] = '1' AND f[3] = '1' AND f[4] = '5' THEN '3'
                WHEN f[2] = '1' AND f[3] = '2' AND f[4] = '5' THEN '4'
                WHEN f[2] = '2' AND f[3] = '1' AND f[4] = '4' AND coalesce(starts_with(f[5], 'terra'), false) THEN '5'
                WHEN f[2] = '2' AND f[3] = '2' AND f[4] = '4' AND coalesce(starts_with(f[5], 'pytest'), false) THEN '6'
                WHEN f[2] = '2' AND f[3] = '1' AND f[4] = '5' THEN '7'
                WHEN f[2] = '3' AND f[3] = '1' AND f[4] = '4' AND coalesce(starts_with(f[5], 'pytest'), false) THEN '8'
                WHEN f[2] = '3' AND f[3] = '1' AND f[4] = '5' THEN '9'
                WHEN f[2] = '4' AND f[3] = '1' AND f[4] = '4' AND coalesce(starts_with(f[5], 'pytest'), false) THEN '10'
                WHEN f[2] = '5' AND f[3] = '1' AND f[4] = '5' THEN '11'
                WHEN f[2] = '6' AND f[3] = '1' AND f[4] = '4' AND coalesce(starts_with(f[5], 'pytest'), false) THEN '13'
           END AS new_case
    FROM line_fields
  )
),
validated AS (
  SELECT build, seq, new_line AS line FROM renumbered WHERE own AND NOT zero
),
audit_base AS (
  SELECT fo.build,
         CASE WHEN EXISTS (SELECT 1 FROM measurement_log m WHERE m.build = fo.build) THEN 'already merged'
              WHEN coalesce(d.result = 'SUCCESS', false) = false THEN 'not successful'
              WHEN mf.build IS NULL THEN 'file missing'
              ELSE 'merged' END AS outcome,
         d.result, mf.entries,
         coalesce((SELECT list_sort(list(regexp_extract(a.path, '([^/]+\.csv)$', 1)))
                   FROM archive_files a
                   WHERE regexp_matches(a.path, '(?:^|/)builds/([0-9]+)/archive/([^/]+\.csv)$')
                     AND TRY_CAST(regexp_extract(a.path, '(?:^|/)builds/([0-9]+)/', 1) AS BIGINT) = fo.build
                     AND NOT regexp_matches(a.path, '/measurements\.csv$')), CAST([] AS VARCHAR[])) AS other_csv
  FROM folders fo
  LEFT JOIN dimension d ON d.build = fo.build
  LEFT JOIN measurement_files mf ON mf.build = fo.build
),
merged_builds AS (
  SELECT build FROM audit_base WHERE outcome = 'merged'
),
versions AS (
  SELECT n.header,
         CAST(coalesce(r.version, (SELECT max(version) FROM schema_registry)
                       + row_number() OVER (PARTITION BY r.version IS NULL ORDER BY n.first_build, n.header)) AS INTEGER) AS version,
         n.first_build, r.version IS NULL AS is_new
  FROM (
    SELECT replace(mf.header, '$', 'USD') || ',revision,build_start,build_duration(hh:mm:ss)' AS header, min(mf.build) AS first_build
    FROM measurement_files mf JOIN merged_builds mb ON mb.build = mf.build
    GROUP BY 1
  ) n LEFT JOIN schema_registry r ON r.header = n.header
),
collected AS (
  SELECT v.version AS schema_version, l.build, l.seq, l.line, d.revision, d.build_start, d.build_duration
  FROM validated l
  JOIN merged_builds mb ON mb.build = l.build
  JOIN measurement_files mf ON mf.build = l.build
  JOIN versions v ON v.header = replace(mf.header, '$', 'USD') || ',revision,build_start,build_duration(hh:mm:ss)'
  LEFT JOIN dimension d ON d.build = l.build
)
