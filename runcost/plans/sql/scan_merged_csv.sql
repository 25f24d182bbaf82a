typed AS (
  SELECT build AS _build, seq, f,
         len(f) <> 10 AS bad_len,
         CASE WHEN f[1] NOT IN ('NA', '') THEN f[1] END AS s1, CASE WHEN f[2] NOT IN ('NA', '') THEN f[2] END AS s2,
         CASE WHEN f[3] NOT IN ('NA', '') THEN f[3] END AS s3, CASE WHEN f[4] NOT IN ('NA', '') THEN f[4] END AS s4,
         CASE WHEN f[5] NOT IN ('NA', '') THEN f[5] END AS s5, CASE WHEN f[6] NOT IN ('NA', '') THEN f[6] END AS s6,
         CASE WHEN f[7] NOT IN ('NA', '') THEN f[7] END AS s7, CASE WHEN f[8] NOT IN ('NA', '') THEN f[8] END AS s8,
         CASE WHEN f[9] NOT IN ('NA', '') THEN f[9] END AS s9, CASE WHEN f[10] NOT IN ('NA', '') THEN f[10] END AS s10
  FROM (
    SELECT build, CAST(row_number() OVER (PARTITION BY build ORDER BY seq) AS INTEGER) AS seq,
           string_split(line || ',' || coalesce(revision, 'NA') || ',' || coalesce(CAST(build_start AS VARCHAR), 'NA') || ','
                        || coalesce(build_duration, 'NA'), ',') AS f
    FROM collected WHERE schema_version = 3
  )
)
SELECT TRY_CAST(s1 AS BIGINT) AS build, seq,
       CAST(coalesce(TRY_CAST(s2 AS INTEGER), -1) AS INTEGER) AS defect_category,
       CAST(coalesce(TRY_CAST(s3 AS BIGINT), -1) AS BIGINT) AS test_case,
       TRY_CAST(s4 AS INTEGER) AS test_approach, s5 AS test_tool,
       CASE WHEN NOT isnan(TRY_CAST(s6 AS DOUBLE)) THEN TRY_CAST(s6 AS DOUBLE) END AS runtime_s,
       TRY_CAST(s7 AS DOUBLE) AS cost_usd, s8 AS revision, TRY_CAST(s9 AS BIGINT) AS build_start, s10 AS build_duration,
       bad_len OR (s1 IS NOT NULL AND TRY_CAST(s1 AS BIGINT) IS NULL) OR (s2 IS NOT NULL AND TRY_CAST(s2 AS INTEGER) IS NULL)
         OR (s3 IS NOT NULL AND TRY_CAST(s3 AS BIGINT) IS NULL) OR (s4 IS NOT NULL AND TRY_CAST(s4 AS INTEGER) IS NULL)
         OR (s6 IS NOT NULL AND TRY_CAST(s6 AS DOUBLE) IS NULL) OR (s7 IS NOT NULL AND TRY_CAST(s7 AS DOUBLE) IS NULL)
         OR (s9 IS NOT NULL AND TRY_CAST(s9 AS BIGINT) IS NULL) AS corrupt
FROM typed
