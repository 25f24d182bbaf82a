"""Physical plans: built-in expressions only, filters and pruning at the scan, bounded windows."""

import re

import pytest

from runcost.plans import jobs as J

LOG_JOBS = [
    J.report_stage_runtime,
    J.report_case_runtime,
    J.report_case_distribution,
    J.report_cost_distribution,
    J.collapse_cycles_job,
    J.validate_archive_lines,
    J.ingest_audit,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LOG_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_static_cohort_filters_reach_the_scan(spark, data_root):
    plan = plan_of(J.cohort_static_cases(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(build,140)" in plan
    assert "In(test_approach, [1,2,3,4])" in plan
    assert "ReadSchema: struct<line_no:bigint,build:bigint,test_case:bigint,test_approach:int" in plan
    assert "build_duration" not in plan and "revision" not in plan


def test_log_windows_are_partitioned_by_build_and_chunk(spark, data_root):
    plan = plan_of(J.tag_cycles(spark, f"{data_root}/sf0.001"))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert windows and all("build" in spec for spec in windows)
    assert any("_chunk" in spec for spec in windows)


def test_log_scans_read_only_used_columns(spark, data_root):
    scans = re.findall(r"ReadSchema: struct<line_no.*", plan_of(J.cohort_phases(spark, f"{data_root}/sf0.001")))
    assert scans and not [s for s in scans if re.search("build_start|build_duration|revision|cost_usd", s)]


@pytest.mark.parametrize("job", [J.report_stage_runtime, J.report_case_cost, J.report_runtime_by_cohort], ids=lambda j: j.__name__)
def test_reports_scan_and_shuffle_the_log_once(spark, data_root, job):
    """The ordered log is stored before the report reads it for kept rows and cycle summaries."""
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "measurement_log.parquet" not in plan and "Window [" not in plan.replace("Window [row_number", "")
    assert "revision" not in "".join(re.findall("ReadSchema: .*", plan))
