shape AS (
  SELECT panel, label, count(*) AS n, min(runtime_s) AS lo, max(runtime_s) AS hi,
         stddev_samp(runtime_s) * pow(count(*), -0.2) AS h
  FROM runtime_panels WHERE runtime_s IS NOT NULL GROUP BY panel, label
  HAVING count(*) >= 2 AND stddev_samp(runtime_s) > 0
),
grid AS (
  SELECT s.*, CAST(g.point AS INTEGER) AS point, s.lo - 2 * s.h + g.point * (s.hi - s.lo + 4 * s.h) / 99 AS x
  FROM shape s, range(100) g(point)
)
SELECT g.panel, g.label, g.point, g.x,
       sum(exp(-pow((g.x - p.runtime_s) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN runtime_panels p ON p.panel = g.panel AND p.label IS NOT DISTINCT FROM g.label AND p.runtime_s IS NOT NULL
GROUP BY g.panel, g.label, g.point, g.x, g.n, g.h
