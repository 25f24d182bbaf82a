SELECT cohort, label, build, line_no, runtime_s FROM case_labeled
UNION ALL
SELECT 4, phase, build, line_no, runtime_s FROM phases
