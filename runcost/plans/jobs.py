"""Jobs bound to a table folder: each takes a session and the folder holding the tables.

These are the entry points a scheduler or the command line calls. Each reads the tables it
needs from ``data_dir`` (see :mod:`runcost.sources.tables`) and returns a lazy DataFrame;
parameters keep their standard defaults unless given (see :class:`runcost.plans.reports.ReportParams`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.functions.pricing import price_runs
from runcost.operators import cohorts as C
from runcost.operators.cycles import append_cycle_totals, collapse_cycles, priced_cycles
from runcost.plans import reports as R
from runcost.operators import cleaning as Cl
from runcost.operators.positions import Running, ordered_scan
from runcost.operators import ingest as I
from runcost.operators import repeats
from runcost.operators.shifts import level_segments
from runcost.plans import collect as P
from runcost.plans import operations as O
from runcost.plans import verify as V
from runcost.plans.convert import convert_generations as convert
from runcost.session import new_run_dir
from runcost.sources import archives as A
from runcost.sources.log import scan_log
from runcost.sources.merged_csv import number_rows, read_log_csv
from runcost.sources.tables import read_table
from runcost.streaming.incremental import run_incremental_ingest


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurement_log")


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_card")


def _views(spark: SparkSession, data_dir: str, params: R.ReportParams = R.ReportParams()) -> R.LogViews:
    return R.LogViews(_log(spark, data_dir), _rates(spark, data_dir), params)


def _stored_views(spark: SparkSession, data_dir: str, job: str, params: R.ReportParams = R.ReportParams(),
                  metadata: bool = False, work_dir: str | None = None) -> R.LogViews:
    """Views for jobs that use cycles in several places: the log is scanned, ordered and shuffled once into
    ``work_dir``, by default a fresh folder. Without ``metadata``, revision, start and duration are not
    read and stay null."""
    log = _log(spark, data_dir)
    if not metadata:
        log = log.withColumns({c: F.lit(None).cast(log.schema[c].dataType) for c in ("revision", "build_start", "build_duration")})
    return R.LogViews(log, _rates(spark, data_dir), params, materialize_dir=work_dir or new_run_dir(spark, job))


# ------------------------------------------------------------------ log scans


def scan_measurements(spark: SparkSession, data_dir: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The merged log as typed rows, with each row's 1-based position in its build (``seq``)."""
    return scan_log(_log(spark, data_dir), chunk_rows).select(
        "line_no", "build", "seq", "defect_category", "test_case", "test_approach", "test_tool",
        "runtime_s", "cost_usd", "revision", "build_start", "build_duration",
    )


def filter_build_range(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Log rows of builds in ``lo < build <= hi``; either bound may be left out, but not both."""
    return C.filter_build_range(_log(spark, data_dir), lo, hi).select("line_no", "build")


def recent_build_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the builds that the static reports cover."""
    return filter_build_range(spark, data_dir, lo=S.STATIC_CUTOFF)


def complete_builds(spark: SparkSession, data_dir: str, k: int = S.COMPLETE_CASE) -> DataFrame:
    """All log rows of builds that ran test case ``k``."""
    return C.complete_builds(scan_log(_log(spark, data_dir), complete_case=k)).select("line_no", "build")


def tag_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's apply-to-destroy cycle within its build, and whether that cycle closed."""
    return scan_log(_log(spark, data_dir), cycles=True).select("line_no", "build", "cycle_no", "closed")


def priced_cycles_job(spark: SparkSession, data_dir: str, split_by: int = 1) -> DataFrame:
    """One priced summary per closed cycle."""
    tagged = scan_log(_log(spark, data_dir), cycles=True)
    return priced_cycles(tagged, _rates(spark, data_dir), split_by).select(
        "build", "apply_line_no", "destroy_line_no", "test_cases", "test_case", "defect_category",
        "runtime_s", "cost_usd", "revision",
    )


def collapse_cycles_job(spark: SparkSession, data_dir: str, split_by: int = 1) -> DataFrame:
    """The log with every closed cycle replaced by its summary at the apply's position."""
    return collapse_cycles(scan_log(_log(spark, data_dir), cycles=True, whole_rows=True), _rates(spark, data_dir), split_by)


def append_cycle_totals_job(spark: SparkSession, data_dir: str, split_by: int = 1) -> DataFrame:
    """The log with each closed cycle's summary added after its destroy."""
    views = _stored_views(spark, data_dir, "append_cycle_totals", metadata=True)
    out = append_cycle_totals(views.scanned, views.rate_card, split_by, views.modes)
    return out.drop("build_start", "build_duration")


def price_runtimes(spark: SparkSession, data_dir: str, split_by: int = 1) -> DataFrame:
    """Fresh cost of every dynamic run from its whole-second runtime and the rate card."""
    rows = (
        _log(spark, data_dir)
        .filter(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES))
        .select("line_no", "build", "runtime_s")
    )
    return price_runs(rows, _rates(spark, data_dir), split_by=split_by)


def report_build_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build duration statistics per build shape (lint-only, static, full, no runs)."""
    return R.report_build_durations(_log(spark, data_dir))


def report_cycle_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh cost of each closed cycle of a complete build beside its rows' stored costs."""
    return R.report_cycle_costs(_log(spark, data_dir), _rates(spark, data_dir))


def label_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels of every row of the log with cycles collapsed."""
    return R.label_measurements(_stored_views(spark, data_dir, "label_measurements"))


def stage_runtime_per_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total runtime of each stage in each build."""
    return R.stage_runtime_per_build(_log(spark, data_dir))


# -------------------------------------------------------------------- cohorts

_CASE = ["line_no", "build", "test_case", "test_approach", "test_tool", "runtime_s"]
_FOLDED = ["line_no", "is_cycle", "build", "test_case", "test_approach", "test_tool", "runtime_s"]


def cohort_static_cases(spark: SparkSession, data_dir: str, cutoff: int = S.STATIC_CUTOFF) -> DataFrame:
    """Static test-case runs of builds above the cutoff."""
    return _views(spark, data_dir, R.ReportParams(cutoff=cutoff)).static_cases().select(*_CASE)


def cohort_dynamic_net(spark: SparkSession, data_dir: str, threshold: float = S.NET_THRESHOLD_S) -> DataFrame:
    """Dynamic test-case runs of at most the threshold, the tests sharing a deployment."""
    return _views(spark, data_dir, R.ReportParams(threshold=threshold)).dynamic_net().select(*_CASE)


def cohort_dynamic_standalone(spark: SparkSession, data_dir: str, threshold: float = S.NET_THRESHOLD_S) -> DataFrame:
    """Dynamic runs over the threshold in complete builds, cycles folded."""
    return _stored_views(spark, data_dir, "cohort_dynamic_standalone", R.ReportParams(threshold=threshold)).dynamic_standalone().select(*_FOLDED)


def cohort_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and destroy rows of complete builds."""
    return _views(spark, data_dir).phases().select(*_CASE, "phase")


def cohort_static_stages(spark: SparkSession, data_dir: str, cutoff: int = S.STATIC_CUTOFF) -> DataFrame:
    """Static stage rows with a runtime in builds above the cutoff."""
    return _views(spark, data_dir, R.ReportParams(cutoff=cutoff)).static_stages().select(*_CASE)


def cohort_dynamic_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic stage rows with a runtime in complete builds, cycles folded."""
    return _stored_views(spark, data_dir, "cohort_dynamic_stages").dynamic_stages().select(*_FOLDED)


def cohort_dynamic_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic test-case rows of complete builds plus priced cycle summaries."""
    return _stored_views(spark, data_dir, "cohort_dynamic_costs").dynamic_costs().select(
        "line_no", "is_cycle", "build", "test_case", "test_approach", "test_cases", "cost_usd"
    )


def split_cost_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost cohort split into shared-cycle cases and complete cycles."""
    return C.split_cost_panels(_stored_views(spark, data_dir, "split_cost_cohort").dynamic_costs()).select("line_no", "is_cycle", "panel")


# -------------------------------------------------------------------- reports


def report_stage_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime of every stage on an average build."""
    return R.report_stage_runtime(_stored_views(spark, data_dir, "report_stage_runtime"))


def report_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-build runtime of each stage per revision, with the change from the previous one."""
    return R.report_stage_trend(_stored_views(spark, data_dir, "report_stage_trend", metadata=True))


def report_case_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime per case over pooled cohorts, then deploy and destroy."""
    return R.report_case_runtime(_stored_views(spark, data_dir, "report_case_runtime"))


def report_case_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime and cost per dynamic case."""
    return R.report_case_cost(_stored_views(spark, data_dir, "report_case_cost"))


def report_runtime_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime per case within each cohort."""
    return R.report_runtime_by_cohort(_stored_views(spark, data_dir, "report_runtime_by_cohort"))


def avg_case_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime per case label over the pooled case cohorts."""
    return R.avg_case_runtime(_stored_views(spark, data_dir, "avg_case_runtime"))


def avg_phase_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime of the deploy and destroy phases."""
    return R.avg_phase_runtime(_views(spark, data_dir))


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case and phase cohorts stacked with their labels."""
    return R.union_cohorts(_stored_views(spark, data_dir, "union_cohorts"))


def ordered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and phase labels in report order."""
    return R.ordered_labels(_stored_views(spark, data_dir, "ordered_labels"))


def report_case_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight runtime statistics per case or phase label."""
    return R.report_case_distribution(_stored_views(spark, data_dir, "report_case_distribution"))


def report_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of per-build stage totals."""
    return R.report_stage_distribution(_stored_views(spark, data_dir, "report_stage_distribution"))


def report_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight cost statistics per short case label."""
    return R.report_cost_distribution(_stored_views(spark, data_dir, "report_cost_distribution"))


def approx_case_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case distribution with approximate quartiles."""
    return R.report_case_distribution(_stored_views(spark, data_dir, "approx_case_distribution"), approximate=True)


def approx_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage distribution with approximate quartiles."""
    return R.report_stage_distribution(_stored_views(spark, data_dir, "approx_stage_distribution"), approximate=True)


def approx_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost distribution with approximate quartiles."""
    return R.report_cost_distribution(_stored_views(spark, data_dir, "approx_cost_distribution"), approximate=True)


def report_table(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Case distribution statistics as fixed-decimal text."""
    return R.report_table(_stored_views(spark, data_dir, "report_table"), digits)


def report_runtime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime against build per panel and label."""
    return R.report_runtime_series(_stored_views(spark, data_dir, "report_runtime_series"))


def report_runtime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves per panel and label."""
    return R.report_runtime_density(_stored_views(spark, data_dir, "report_runtime_density"))


def report_runtime_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime box-and-whisker figures per panel and label."""
    return R.report_runtime_boxes(_stored_views(spark, data_dir, "report_runtime_boxes"))


def report_cost_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost box-and-whisker figures per panel and short label."""
    return R.report_cost_boxes(_stored_views(spark, data_dir, "report_cost_boxes"))


def avg_runtime_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All average reports in one run, over the log scanned once into ``work_dir``."""
    return R.avg_runtime_report(_stored_views(spark, data_dir, "avg_runtime_report", work_dir=work_dir))


def runtime_distribution_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All runtime distribution outputs in one run, over the log scanned once into ``work_dir``."""
    return R.runtime_distribution_report(_stored_views(spark, data_dir, "runtime_distribution_report", work_dir=work_dir))


def cost_distribution_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All cost distribution outputs in one run, over the log scanned once into ``work_dir``."""
    return R.cost_distribution_report(_stored_views(spark, data_dir, "cost_distribution_report", work_dir=work_dir))


# ------------------------------------------------------------- archive side


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "build_records")


def _archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scan_build_archives(_archives(spark, data_dir)).select("build", "seq", "line")


def scan_build_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every archived measurement file, with the file's header."""
    return A.scan_build_archives(_archives(spark, data_dir))


def scan_build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result, commit, start and duration of every build record."""
    return A.scan_build_records(_records(spark, data_dir))


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result, short revision, start stamp and duration text of every build record."""
    return A.build_dimension(_records(spark, data_dir))


def drop_foreign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines that belong to the build folder they were found in."""
    return Cl.drop_foreign_rows(_archive_lines(spark, data_dir))


def remap_test_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines with old case ids renumbered."""
    return Cl.remap_test_cases(_archive_lines(spark, data_dir))


def drop_zero_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines without a corrupt zero runtime."""
    return Cl.drop_zero_runtime(_archive_lines(spark, data_dir))


def validate_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines after all three cleaning rules."""
    return Cl.validate_archive_lines(_archive_lines(spark, data_dir))


def rejected_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines that cleaning drops, with the reason."""
    return Cl.rejected_archive_lines(_archive_lines(spark, data_dir))


def attach_build_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of builds with a record, with the record's three report columns."""
    files = I.attach_build_metadata(A.measurement_files(_archives(spark, data_dir)), build_dimension(spark, data_dir))
    return Cl.validate_archive_lines(A.file_lines(files)).select("build", "seq", "line", "revision", "build_start", "build_duration")


def successful_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds that succeeded and have a measurement file."""
    return I.successful_builds(build_dimension(spark, data_dir), A.measurement_files(_archives(spark, data_dir)))


def _folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.build_folders(_archives(spark, data_dir), _records(spark, data_dir))


def unmerged_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build folders with no row in the merged log."""
    return I.unmerged_builds(_folders(spark, data_dir), _log(spark, data_dir))


def entry_count_gate(spark: SparkSession, data_dir: str, n: int = 18) -> DataFrame:
    """Builds whose measurement file has exactly ``n`` data lines (18: one full build)."""
    return I.entry_count_gate(A.measurement_files(_archives(spark, data_dir)), n)


def select_builds(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Build folders to collect, optionally within inclusive bounds."""
    return I.select_builds(_folders(spark, data_dir), lo, hi)


def _decisions(spark: SparkSession, data_dir: str, warehouse: str | None = None, lo=None, hi=None, entries=None) -> DataFrame:
    log = _log(spark, data_dir)
    merged = log if warehouse is None else P.already_merged(spark, log, warehouse)
    return P.decide_builds(_archives(spark, data_dir), _records(spark, data_dir), merged, lo, hi, entries)


def ingest_audit(spark: SparkSession, data_dir: str, lo=None, hi=None, entries: int | None = None) -> DataFrame:
    """One outcome per build folder: why it is merged or skipped."""
    return _decisions(spark, data_dir, lo=lo, hi=hi, entries=entries).select(*P.AUDIT_COLUMNS)


def schema_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None, lo=None, hi=None,
                    entries: int | None = None) -> DataFrame:
    """Generation number of each header of the builds to merge; new headers are registered."""
    warehouse = warehouse or new_run_dir(spark, "schema_versions")
    registry = P.current_registry(spark, read_table(spark, data_dir, "schema_registry"), warehouse)
    versions = P.header_versions(_decisions(spark, data_dir, warehouse, lo, hi, entries), registry)
    versions.filter(F.col("is_new")).select("version", "header").write.mode("append").parquet(f"{warehouse}/registry")
    registered = spark.read.parquet(f"{warehouse}/registry").select("header", F.col("version").alias("_v"))
    # Report the versions as registered, so a rerun reads the same numbers back.
    return (
        versions.join(registered, "header", "left")
        .select("header", F.coalesce("_v", "version").cast("int").alias("version"), "first_build", "is_new")
    )


def collect_builds(spark: SparkSession, data_dir: str, warehouse: str | None = None, lo=None, hi=None,
                   entries: int | None = None) -> DataFrame:
    """Merge landed builds into a warehouse folder; the rows written by this run."""
    warehouse = warehouse or new_run_dir(spark, "collect_builds")
    return P.collect_builds(
        spark,
        _archives(spark, data_dir),
        _records(spark, data_dir),
        _log(spark, data_dir),
        read_table(spark, data_dir, "schema_registry"),
        warehouse,
        lo,
        hi,
        entries,
    )


def _export(spark: SparkSession, data_dir: str, warehouse: str, out: str) -> DataFrame:
    """Collect and export what is not exported yet; the registry with its headers."""
    collect_builds(spark, data_dir, warehouse)
    registry = P.current_registry(spark, read_table(spark, data_dir, "schema_registry"), warehouse)
    P.export_merged_csv(spark, warehouse, registry, out)
    return registry


def extend_log(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collect, then the merged log with the collected builds as typed rows, for the reports to read."""
    warehouse = warehouse or new_run_dir(spark, "extend_log")
    collect_builds(spark, data_dir, warehouse)
    return P.extended_log(spark, _log(spark, data_dir), warehouse)


def report_build_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each complete build costs, in build order: cycles priced once, other dynamic runs alone."""
    return R.report_build_cost(_stored_views(spark, data_dir, "report_build_cost", metadata=True))


def report_category_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What finding each defect category costs by test approach, shared deployments split among their tests."""
    return R.report_category_cost(_stored_views(spark, data_dir, "report_category_cost"))


def drop_repeated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's rows without further copies of builds that were merged more than once."""
    return repeats.drop_repeated_blocks(_log(spark, data_dir)).select("line_no", "build", "copies")


def verify_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged build against the archived file it came from."""
    return V.verify_log(_log(spark, data_dir), _archives(spark, data_dir), _records(spark, data_dir), read_table(spark, data_dir, "schema_registry"))


def flag_slow_builds(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collect, then each stage of the collected builds against its usual runtime in the merged log."""
    warehouse = warehouse or new_run_dir(spark, "flag_slow_builds")
    collect_builds(spark, data_dir, warehouse)
    log = _log(spark, data_dir)
    return V.flag_slow_builds(P.collected_log(spark, log, warehouse), log)


def find_runtime_shifts(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The builds between which each stage's runtime kept its level, to choose where reports should begin."""
    stage = ["test_approach", "test_tool"]
    found = level_segments(stage_runtime_per_build(spark, data_dir).select(*stage, "build", "runtime_s"), stage, "build", "runtime_s", alpha)
    return found.select(
        *stage,
        "segment",
        F.col("first").alias("first_build"),
        F.col("last").alias("last_build"),
        F.col("n").alias("builds"),
        F.col("median").alias("median_s"),
        "ratio",
    )


def find_overlapping_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploying builds that ran at the same time, whose measurements are suspect."""
    return O.find_overlapping_builds(_log(spark, data_dir))


def report_infrastructure_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the deployed infrastructure cost per hour at each revision."""
    return O.report_infrastructure_price(_log(spark, data_dir))


def report_cost_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """What builds of each result cost, those that never reach the log included."""
    registry = read_table(spark, data_dir, "schema_registry")
    return O.report_cost_by_result(_archives(spark, data_dir), _records(spark, data_dir), registry, _rates(spark, data_dir))


def convert_generations(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collect, then the collected builds of other file generations in the log's layout, seconds and prices."""
    warehouse = warehouse or new_run_dir(spark, "convert_generations")
    collect_builds(spark, data_dir, warehouse)
    registry = P.current_registry(spark, read_table(spark, data_dir, "schema_registry"), warehouse)
    return convert(P.written_rows(spark, warehouse), registry, _log(spark, data_dir), _rates(spark, data_dir))


def refresh_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge newly landed builds, then the runtime and cost averages over the log and all builds collected so far.

    Builds that stand in the log several times count once. Each report is also written as a table of its own to
    a new folder under ``<warehouse>/reports``, and collected builds stay in the warehouse for later runs.
    """
    warehouse = warehouse or new_run_dir(spark, "refresh_reports")
    log = repeats.drop_repeated_blocks(extend_log(spark, data_dir, warehouse).drop("corrupt")).drop("copies")
    run = f"{warehouse}/reports/{uuid.uuid4().hex}"
    views = R.LogViews(log, _rates(spark, data_dir), materialize_dir=f"{run}/views")
    reports = {"stages": R.report_stage_runtime(views), "cases": R.report_case_runtime(views), "costs": R.report_case_cost(views)}
    columns = {"label": "string", "test_approach": "int", "test_case": "bigint", "avg_runtime_s": "double", "avg_cost_usd": "double"}
    stacked = None
    for name, report in reports.items():
        report.write.parquet(f"{run}/{name}")
        written = spark.read.parquet(f"{run}/{name}")
        values = [F.col(c) if c in report.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        part = written.select(F.lit(name).alias("report"), *values)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def load_merged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A log kept as comma-separated files in ``folder``, with each row's position in its build."""
    return number_rows(read_log_csv(spark, folder))


def report_leaked_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds that deployed infrastructure and never destroyed it, with its cost by the build's end."""
    return R.report_leaked_deployments(_log(spark, data_dir), _rates(spark, data_dir))


def export_merged_csv(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collect, then append all merged rows not yet exported as CSV text per schema version; the
    lines read back.

    Each line read back carries the ``seq`` of the merged row it was written from: within a
    build, lines are written in ``seq`` order, so the p-th line is the build's p-th row.
    """
    warehouse = warehouse or new_run_dir(spark, "export_merged_csv")
    out = f"{warehouse}/csv"
    registry = _export(spark, data_dir, warehouse, out)
    headers = P.version_headers(registry)
    parts = [P.read_merged_text(spark, P.version_folder(out, v), v, headers[v]) for v in P.written_versions(spark, out)]
    if not parts:
        return spark.createDataFrame([], "schema_version int, build bigint, seq int, text string")
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    ranked = ordered_scan(
        P.written_rows(spark, warehouse).select("build", F.col("seq").alias("row_seq")),
        ["build"],
        F.expr(f"row_seq div {S.DEFAULT_CHUNK_ROWS}"),
        ["row_seq"],
        [Running("seq", "sum", F.lit(1), "prefix")],
    ).withColumn("seq", F.col("seq").cast("int"))
    return lines.join(ranked, ["build", "seq"], "inner").select("schema_version", "build", F.col("row_seq").alias("seq"), "text")


def scan_merged_csv(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collect, export as CSV text, and read the version-3 folder back as typed rows."""
    warehouse = warehouse or new_run_dir(spark, "scan_merged_csv")
    _export(spark, data_dir, warehouse, f"{warehouse}/csv")
    if S.LOG_VERSION not in P.written_versions(spark, f"{warehouse}/csv"):
        return spark.createDataFrame([], P.SCANNED_COLUMNS)
    return P.scan_merged_csv(spark, P.version_folder(f"{warehouse}/csv", S.LOG_VERSION))


def incremental_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None, steps: int = 3) -> DataFrame:
    """Stream the landed files of ``data_dir`` into a warehouse folder, in ``steps`` by landing time; the merged rows."""
    warehouse = warehouse or new_run_dir(spark, "incremental_ingest")
    run_incremental_ingest(
        spark,
        data_dir,
        data_dir,
        _log(spark, data_dir),
        read_table(spark, data_dir, "schema_registry"),
        warehouse,
        f"{warehouse}/_checkpoint",
        archive_glob="archive_files.parquet",
        records_glob="build_records.parquet",
        steps=steps,
    )
    return P.written_rows(spark, warehouse)
