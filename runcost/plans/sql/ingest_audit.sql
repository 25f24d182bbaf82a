SELECT a.build, a.outcome, a.result, a.entries,
       CAST(CASE WHEN a.outcome = 'merged' THEN (SELECT count(*) FROM validated v WHERE v.build = a.build) END AS INTEGER) AS kept,
       a.other_csv
FROM audit_base a
