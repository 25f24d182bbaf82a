SELECT line_no,
       'TC' || id_text || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS label,
       'TC' || id_text AS short_label,
       CASE WHEN test_tool = 'terraform apply' THEN 'deploy' WHEN test_tool = 'terraform destroy' THEN 'destroy' END AS phase_label,
       test_tool || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS stage_label
FROM (
  SELECT *,
         CASE WHEN is_cycle THEN CASE WHEN len(test_cases) > 0 THEN array_to_string(test_cases, ',') ELSE '-1' END
              WHEN length(CAST(test_case AS VARCHAR)) > 2 THEN array_to_string(string_split(CAST(test_case AS VARCHAR), ''), ',')
              ELSE CAST(test_case AS VARCHAR) END AS id_text
  FROM folded
)
