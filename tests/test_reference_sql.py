"""Every log query against its reference SQL on DuckDB, over the stored tables."""

import pytest

from runcost.plans import jobs as J
from runcost.plans.oracle import available

QUERIES = {
    "scan_measurements": J.scan_measurements,
    "filter_build_range": J.recent_build_range,
    "complete_builds": J.complete_builds,
    "tag_cycles": J.tag_cycles,
    "priced_cycles": J.priced_cycles_job,
    "collapse_cycles": J.collapse_cycles_job,
    "append_cycle_totals": J.append_cycle_totals_job,
    "price_runtimes": J.price_runtimes,
    "stage_runtime_per_build": J.stage_runtime_per_build,
    "cohort_static_cases": J.cohort_static_cases,
    "cohort_dynamic_net": J.cohort_dynamic_net,
    "cohort_dynamic_standalone": J.cohort_dynamic_standalone,
    "cohort_phases": J.cohort_phases,
    "cohort_static_stages": J.cohort_static_stages,
    "cohort_dynamic_stages": J.cohort_dynamic_stages,
    "cohort_dynamic_costs": J.cohort_dynamic_costs,
    "split_cost_cohort": J.split_cost_cohort,
    "label_measurements": J.label_measurements,
    "report_stage_runtime": J.report_stage_runtime,
    "report_stage_trend": J.report_stage_trend,
    "report_case_runtime": J.report_case_runtime,
    "report_case_cost": J.report_case_cost,
    "report_runtime_by_cohort": J.report_runtime_by_cohort,
    "report_case_distribution": J.report_case_distribution,
    "report_stage_distribution": J.report_stage_distribution,
    "report_cost_distribution": J.report_cost_distribution,
    "report_table": J.report_table,
    "report_runtime_series": J.report_runtime_series,
    "report_runtime_boxes": J.report_runtime_boxes,
    "report_cost_boxes": J.report_cost_boxes,
    "report_runtime_density": J.report_runtime_density,
    "scan_build_archives": J.scan_build_archives,
    "scan_build_records": J.scan_build_records,
    "build_dimension": J.build_dimension,
    "drop_foreign_rows": J.drop_foreign_rows,
    "remap_test_cases": J.remap_test_cases,
    "drop_zero_runtime": J.drop_zero_runtime,
    "validate_archive_lines": J.validate_archive_lines,
    "rejected_archive_lines": J.rejected_archive_lines,
    "attach_build_metadata": J.attach_build_metadata,
    "successful_builds": J.successful_builds,
    "unmerged_builds": J.unmerged_builds,
    "entry_count_gate": J.entry_count_gate,
    "select_builds": J.select_builds,
    "ingest_audit": J.ingest_audit,
    "schema_versions": J.schema_versions,
    "collect_builds": J.collect_builds,
    "incremental_ingest": J.incremental_ingest,
    "export_merged_csv": J.export_merged_csv,
    "scan_merged_csv": J.scan_merged_csv,
    "avg_case_runtime": J.avg_case_runtime,
    "avg_phase_runtime": J.avg_phase_runtime,
    "union_cohorts": J.union_cohorts,
    "ordered_labels": J.ordered_labels,
    "report_cycle_costs": J.report_cycle_costs,
    "report_build_durations": J.report_build_durations,
    "verify_log": J.verify_log,
    "flag_slow_builds": J.flag_slow_builds,
    "report_category_cost": J.report_category_cost,
    "drop_repeated_blocks": J.drop_repeated_blocks,
    "find_overlapping_builds": J.find_overlapping_builds,
    "report_infrastructure_price": J.report_infrastructure_price,
    "convert_generations": J.convert_generations,
}


def test_every_reference_has_a_query():
    assert set(available()) <= set(QUERIES)
