spans AS (
  SELECT build, min(build_start) FILTER (WHERE t IS NOT NULL) AS build_start, min(t) AS b, max(d) AS duration_s
  FROM (
    SELECT build, build_start, test_approach,
           CAST(epoch(try_strptime(CAST(build_start AS VARCHAR), '%Y%m%d%H%M%S')) AS BIGINT) AS t,
           CASE WHEN regexp_matches(build_duration, '^\d+:[0-5]\d:[0-5]\d$') THEN
             CAST(split_part(build_duration, ':', 1) AS BIGINT) * 3600 + CAST(split_part(build_duration, ':', 2) AS BIGINT) * 60
             + CAST(split_part(build_duration, ':', 3) AS BIGINT) END AS d
    FROM measurement_log
  )
  GROUP BY build HAVING bool_or(test_approach IN (5, 6)) AND min(t) IS NOT NULL AND max(d) > 0
),
pairs AS (
  SELECT a.build, greatest(a.b, o.b) AS f, least(a.b + a.duration_s, o.b + o.duration_s) AS t
  FROM spans a JOIN spans o ON o.build <> a.build AND o.b < a.b + a.duration_s AND a.b < o.b + o.duration_s
),
merged AS (
  SELECT build, count(*) AS overlaps, sum(greatest(0, t - greatest(f, coalesce(reached, f)))) AS overlap_s
  FROM (SELECT *, max(t) OVER (PARTITION BY build ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM pairs)
  GROUP BY build
)
SELECT s.build, s.build_start, s.duration_s, coalesce(m.overlaps, 0) AS overlaps, CAST(coalesce(m.overlap_s, 0) AS BIGINT) AS overlap_s
FROM spans s LEFT JOIN merged m ON m.build = s.build
