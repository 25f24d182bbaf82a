"""Average and distribution reports over the merged measurement log.

Each report is a function of the raw log and the rate card. :class:`LogViews` builds the shared
views once: normalized rows, the ordered scan (sequence, completeness and cycle tags), and
complete builds with cycles collapsed or appended. Reports compose cohorts from
:mod:`runcost.operators.cohorts`, label them, and aggregate. Report order is a column (``ord``),
computed on the small aggregated result.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.functions.pricing import billing_modes, price_expr
from runcost.functions.labels import case_id_text, case_label, phase_label, short_case_label, stage_label
from runcost.functions.text import fixed_decimals
from runcost.operators import cohorts as C
from runcost.operators.cycles import append_cycle_totals, collapse_cycles, priced_cycles
from runcost.operators.positions import join_null_safe, position_within
from runcost.operators.stats import STAT_COLUMNS, box_statistics, density_curves, summary_statistics
from runcost.sources.log import normalize_log, scan_log

#: Rows of a series that one task orders.
SLICE_ROWS = 1_000_000
#: Columns of the folded log that the chart panels use.
_PANEL_COLUMNS = ("line_no", "is_cycle", "build", "test_case", "test_cases", "test_approach", "test_tool", "runtime_s")


@dataclass(frozen=True)
class ReportParams:
    """Analysis parameters: static cutoff build, net runtime threshold, final test case, cost
    divisor and scan chunk size."""

    cutoff: int = S.STATIC_CUTOFF
    threshold: float = S.NET_THRESHOLD_S
    complete_case: int = S.COMPLETE_CASE
    split_by: int = 1
    chunk_rows: int = S.DEFAULT_CHUNK_ROWS


class LogViews:
    """The views of one log that the reports share. All are lazy DataFrames, each built on first
    use, so a report pays plan analysis (and the rate card read) only for the views it needs."""

    def __init__(self, log: DataFrame, rate_card: DataFrame, params: ReportParams = ReportParams(),
                 materialize_dir: str | None = None):
        """``materialize_dir``, a folder not used before, receives the scanned log as a Parquet table that all
        views then read: the ordered scan and its shuffle run once however many views and reports follow,
        and each reads only the columns it needs. Values of the chart panels are stored there too."""
        self.params = params
        self._dir = materialize_dir
        self.rate_card = rate_card
        self._log = log
        self._materialized = False
        if materialize_dir is not None:
            path = f"{materialize_dir}/scanned_log"
            self.scanned.write.parquet(path)
            self.scanned = self.scanned.sparkSession.read.parquet(path)
            self._materialized = True

    @cached_property
    def scanned(self) -> DataFrame:
        params = self.params
        return scan_log(self._log, params.chunk_rows, complete_case=params.complete_case, cycles=True)

    @cached_property
    def rows(self) -> DataFrame:
        """Normalized rows; the materialized scan when there is one, so the raw log is not read."""
        return self.scanned if self._materialized else normalize_log(self._log)

    @cached_property
    def modes(self) -> list[tuple[int, int, int]]:
        return billing_modes(self.rate_card)

    @cached_property
    def complete(self) -> DataFrame:
        return C.complete_builds(self.scanned)

    @cached_property
    def folded(self) -> DataFrame:
        return collapse_cycles(self.complete, self.rate_card, self.params.split_by, self.modes)

    @cached_property
    def appended(self) -> DataFrame:
        return append_cycle_totals(self.complete, self.rate_card, self.params.split_by, self.modes)

    @cached_property
    def panels(self) -> DataFrame:
        """Values of the chart panels, see :func:`runtime_panels`."""
        if self._dir is None:
            return runtime_panels(self)
        # Standalone cases are among the rows of dynamic stages, so cycles are folded once for both.
        views = copy(self)
        views.folded = self._stored(self.dynamic_stages().select(*_PANEL_COLUMNS), "folded_runs")
        return self._stored(runtime_panels(views), "panels")

    def _stored(self, view: DataFrame, name: str) -> DataFrame:
        path = f"{self._dir}/{name}"
        view.write.parquet(path)
        return view.sparkSession.read.schema(view.schema).parquet(path)

    # Cohorts.
    def static_cases(self) -> DataFrame:
        return C.static_cases(self.rows, self.params.cutoff)

    def dynamic_net(self) -> DataFrame:
        return C.dynamic_net(self.rows, self.params.threshold)

    def dynamic_standalone(self) -> DataFrame:
        return C.dynamic_standalone(self.folded, self.params.threshold)

    def phases(self) -> DataFrame:
        return C.phases(self.scanned)

    def static_stages(self) -> DataFrame:
        return C.static_stages(self.rows, self.params.cutoff)

    def dynamic_stages(self) -> DataFrame:
        return C.dynamic_stages(self.folded)

    def dynamic_costs(self) -> DataFrame:
        return C.dynamic_costs(self.appended)


def _case_label_of(df: DataFrame) -> Column:
    if "is_cycle" in df.columns:
        text = case_id_text(F.col("test_case"), F.col("test_cases"), F.col("is_cycle"))
    else:
        text = case_id_text(F.col("test_case"))
    return case_label(text, F.col("test_approach"))


def _short_label_of(df: DataFrame) -> Column:
    if "is_cycle" in df.columns:
        return short_case_label(case_id_text(F.col("test_case"), F.col("test_cases"), F.col("is_cycle")))
    return short_case_label(case_id_text(F.col("test_case")))


def case_values(df: DataFrame, with_cost: bool = False) -> DataFrame:
    """Case rows as ``(label, test_approach, test_case, build, line_no, runtime_s[, cost_usd])``."""
    cols = [
        _case_label_of(df).alias("label"),
        "test_approach",
        "test_case",
        "build",
        "line_no",
        "runtime_s",
    ]
    if with_cost:
        cols.append("cost_usd")
    return df.select(*cols)


def phase_values(phases: DataFrame) -> DataFrame:
    return phases.select(
        F.col("phase").alias("label"),
        F.lit(None).cast("int").alias("test_approach"),
        F.lit(None).cast("long").alias("test_case"),
        "build",
        "line_no",
        "runtime_s",
    )


def stage_sums(stage_rows: DataFrame) -> DataFrame:
    """Total runtime per build and stage ``(test_approach, test_tool)``, with the stage label."""
    return (
        stage_rows.groupBy("build", "test_approach", "test_tool")
        .agg(F.sum("runtime_s").alias("runtime_s"))
        .withColumn("label", stage_label(F.col("test_tool"), F.col("test_approach")))
    )


def _numbered(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """Number the rows of a small result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- averages


def stage_runtime_per_build(log: DataFrame) -> DataFrame:
    """Total runtime of each stage in each build, over rows with a runtime, approach and tool."""
    rows = normalize_log(log).filter(
        F.col("runtime_s").isNotNull() & F.col("test_approach").isNotNull() & F.col("test_tool").isNotNull()
    )
    return stage_sums(rows).select("build", "test_approach", "test_tool", "label", "runtime_s")


def _stage_totals(views: LogViews) -> DataFrame:
    cols = ["build", "test_approach", "test_tool", "runtime_s"]
    static = views.static_stages().select(*cols).withColumn("_part", F.lit(1))
    dynamic = views.dynamic_stages().select(*cols).withColumn("_part", F.lit(2))
    sums = (
        static.unionByName(dynamic)
        .groupBy("_part", "build", "test_approach", "test_tool")
        .agg(F.sum("runtime_s").alias("runtime_s"))
    )
    return sums.withColumn("label", stage_label(F.col("test_tool"), F.col("test_approach")))


def report_stage_runtime(views: LogViews) -> DataFrame:
    """Mean runtime of every stage on an average build: the mean of per-build stage totals.

    A build without the stage does not count as zero.
    """
    return (
        _stage_totals(views)
        .groupBy("test_approach", "test_tool", "label")
        .agg(F.avg("runtime_s").alias("avg_runtime_s"))
        .select("test_approach", "test_tool", "label", "avg_runtime_s")
    )


def report_stage_trend(views: LogViews) -> DataFrame:
    """Mean per-build runtime of each stage per revision, to see which commits made a stage
    slower or faster.

    Revisions of a stage are numbered (``ord``) in the order of their first build; ``delta_s``
    is the change of the mean from the stage's previous revision. A build counts under the
    least revision among its rows of that stage; a build none of whose rows of that stage has a
    revision counts under a null revision. As in
    the stage report, a build without the stage does not count as zero. Stage cohorts are the
    same: static stages of recent builds, dynamic stages of complete builds with cycles folded.
    """
    cols = ["build", "revision", "test_approach", "test_tool", "runtime_s"]
    stage_rows = views.static_stages().select(*cols).unionByName(views.dynamic_stages().select(*cols))
    per_build = stage_rows.groupBy("build", "test_approach", "test_tool").agg(
        F.sum("runtime_s").alias("runtime_s"), F.min("revision").alias("revision")
    )
    per_revision = per_build.groupBy("test_approach", "test_tool", "revision").agg(
        F.min("build").alias("first_build"),
        F.count(F.lit(1)).alias("builds"),
        F.avg("runtime_s").alias("avg_runtime_s"),
    )
    # A stage's revisions are numbered in slices; each then meets the one before it.
    stage = ["test_approach", "test_tool"]
    slices = int(per_revision.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = position_within(per_revision, stage, ["first_build"], "ord", slices)
    before = placed.select(*stage, (F.col("ord") + 1).alias("ord"), F.col("avg_runtime_s").alias("_before"))
    return join_null_safe(placed, before, [*stage, "ord"], "left").select(
        stage_label(F.col("test_tool"), F.col("test_approach")).alias("label"),
        *stage,
        "revision",
        "first_build",
        "builds",
        "avg_runtime_s",
        "ord",
        (F.col("avg_runtime_s") - F.col("_before")).alias("delta_s"),
    )


def _pooled_cases(views: LogViews, with_cost: bool = False, static: bool = True) -> DataFrame:
    parts = []
    if static:
        parts.append(case_values(views.static_cases(), with_cost))
    parts += [case_values(views.dynamic_net(), with_cost), case_values(views.dynamic_standalone(), with_cost)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def avg_case_runtime(views: LogViews) -> DataFrame:
    """Mean runtime per case label over the pooled static, net and standalone cohorts, ordered by
    approach, case and label."""
    grouped = _pooled_cases(views).groupBy("label").agg(
        F.min("test_approach").alias("test_approach"),
        F.min("test_case").alias("test_case"),
        F.avg("runtime_s").alias("avg_runtime_s"),
    )
    return _numbered(grouped, [F.col("test_approach"), F.col("test_case"), F.col("label")]).select(
        "label", "test_approach", "test_case", "avg_runtime_s", "ord"
    )


def avg_phase_runtime(views: LogViews) -> DataFrame:
    """Mean runtime of the deploy and destroy phases of complete builds."""
    return views.phases().groupBy(F.col("phase").alias("label")).agg(F.avg("runtime_s").alias("avg_runtime_s"))


def union_cohorts(views: LogViews) -> DataFrame:
    """The cohorts stacked, duplicates kept: static, net and standalone case rows with their case
    label, then phase rows labelled deploy or destroy; ``cohort`` numbers them in that order."""
    def tagged(df: DataFrame, cohort: int) -> DataFrame:
        return df.select(F.lit(cohort).alias("cohort"), "label", "build", "line_no", "runtime_s")

    return (
        tagged(case_values(views.static_cases()), 1)
        .unionByName(tagged(case_values(views.dynamic_net()), 2))
        .unionByName(tagged(case_values(views.dynamic_standalone()), 3))
        .unionByName(tagged(phase_values(views.phases()), 4))
    )


def ordered_labels(views: LogViews) -> DataFrame:
    """Each case or phase label with its report position: first appearance over the cohorts in
    the order static, net, standalone, phases, and within a cohort by approach, case and label."""
    values = case_distribution_values(views)
    first = values.groupBy("label").agg(F.min(F.struct("_cohort", "test_approach", "test_case", "label")).alias("_first"))
    return _numbered(first, [F.col("_first")]).select("label", "ord")


def report_case_runtime(views: LogViews) -> DataFrame:
    """Mean runtime per case label over static, net and standalone runs, then the two phases."""
    cases = (
        _pooled_cases(views)
        .groupBy("label")
        .agg(
            F.min("test_approach").alias("test_approach"),
            F.min("test_case").alias("test_case"),
            F.avg("runtime_s").alias("avg_runtime_s"),
        )
        .withColumn("_group", F.lit(0))
    )
    phases = (
        views.phases()
        .groupBy(F.col("phase").alias("label"))
        .agg(F.avg("runtime_s").alias("avg_runtime_s"))
        .select(
            "label",
            F.lit(None).cast("int").alias("test_approach"),
            F.lit(None).cast("long").alias("test_case"),
            "avg_runtime_s",
            F.lit(1).alias("_group"),
        )
    )
    both = cases.unionByName(phases)
    ordered = _numbered(both, [F.col("_group"), F.col("test_approach"), F.col("test_case"), F.col("label")])
    return ordered.select("label", "test_approach", "test_case", "avg_runtime_s", "ord")


def report_case_cost(views: LogViews) -> DataFrame:
    """Mean runtime and mean cost per dynamic case label over net and standalone runs."""
    grouped = (
        _pooled_cases(views, with_cost=True, static=False)
        .groupBy("label")
        .agg(
            F.min("test_approach").alias("test_approach"),
            F.min("test_case").alias("test_case"),
            F.avg("runtime_s").alias("avg_runtime_s"),
            F.avg("cost_usd").alias("avg_cost_usd"),
        )
    )
    ordered = _numbered(grouped, [F.col("test_approach"), F.col("test_case"), F.col("label")])
    return ordered.select("label", "test_approach", "test_case", "avg_runtime_s", "avg_cost_usd", "ord")


def report_runtime_by_cohort(views: LogViews) -> DataFrame:
    """Mean runtime per label within each cohort: static, net, standalone and phases."""
    panels = (
        case_values(views.static_cases()).withColumn("panel", F.lit("static"))
        .unionByName(case_values(views.dynamic_net()).withColumn("panel", F.lit("net")))
        .unionByName(case_values(views.dynamic_standalone()).withColumn("panel", F.lit("standalone")))
        .unionByName(phase_values(views.phases()).withColumn("panel", F.lit("phases")))
    )
    return panels.groupBy("panel", "label").agg(F.avg("runtime_s").alias("avg_runtime_s"))


# ----------------------------------------------------------- distributions


def _ordered_stats(values: DataFrame, value: str, first: Column, approximate: bool,
                   tie: list[Column] = ()) -> DataFrame:
    """Statistics per label numbered by the least ``first`` of each label (then ``tie``); the
    order key and the statistics come from one pass over ``values``."""
    stats = summary_statistics(values, ["label"], value, approximate=approximate, first=first)
    return _numbered(stats, [F.col("_first"), *tie]).select("label", "ord", *STAT_COLUMNS)


def case_distribution_values(views: LogViews) -> DataFrame:
    """Runtimes of static, net, standalone and phase rows with label and ordering keys."""
    def tagged(df: DataFrame, cohort: int) -> DataFrame:
        return df.withColumn("_cohort", F.lit(cohort))

    return (
        tagged(case_values(views.static_cases()), 1)
        .unionByName(tagged(case_values(views.dynamic_net()), 2))
        .unionByName(tagged(case_values(views.dynamic_standalone()), 3))
        .unionByName(
            tagged(phase_values(views.phases()), 4).withColumn(
                "test_approach", F.when(F.col("label") == "deploy", F.lit(0)).otherwise(F.lit(1))
            )
        )
    )


def report_case_distribution(views: LogViews, approximate: bool = False) -> DataFrame:
    """Eight runtime statistics per case or phase label over the pooled cohorts.

    Labels are numbered by first appearance: cohorts in the order static, net, standalone,
    phases, and within a cohort by approach, case and label; deploy before destroy.
    """
    values = case_distribution_values(views)
    first = F.struct("_cohort", "test_approach", "test_case", "label")
    return _ordered_stats(values, "runtime_s", first, approximate)


def report_stage_distribution(views: LogViews, approximate: bool = False) -> DataFrame:
    """Eight statistics of per-build stage totals; static stages first, each by first build."""
    totals = _stage_totals(views)
    first = F.struct("_part", F.col("build"), "test_approach", "test_tool")
    return _ordered_stats(totals, "runtime_s", first, approximate)


def _cost_values(views: LogViews) -> DataFrame:
    costs = views.dynamic_costs()
    return costs.select(_short_label_of(costs).alias("label"), "test_case", "cost_usd")


def report_cost_distribution(views: LogViews, approximate: bool = False) -> DataFrame:
    """Eight cost statistics per short case label of complete builds, cycles included."""
    return _ordered_stats(_cost_values(views), "cost_usd", F.col("test_case"), approximate, [F.col("label")])


def report_table(views: LogViews, digits: int = 2) -> DataFrame:
    """The case distribution statistics as text with ``digits`` decimals."""
    stats = report_case_distribution(views)
    return stats.select("label", "ord", *[fixed_decimals(F.col(c), digits).alias(c) for c in STAT_COLUMNS])


def runtime_panels(views: LogViews, stages: bool = True) -> DataFrame:
    """Values of the chart panels: ``(panel, label, build, line_no, stage_approach, stage_tool,
    runtime_s)``.

    Case panels keep null runtimes; stage panels hold per-build stage totals and name their
    stage, so two stages sharing a label (a missing tool) keep a fixed order within a build.
    """
    cols = ["panel", "label", "build", "line_no", "stage_approach", "stage_tool", "runtime_s"]

    def cases(df: DataFrame, panel: str) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            "label",
            "build",
            "line_no",
            F.lit(None).cast("int").alias("stage_approach"),
            F.lit(None).cast("string").alias("stage_tool"),
            "runtime_s",
        )

    out = (
        cases(case_values(views.static_cases()), "static_cases")
        .unionByName(cases(case_values(views.dynamic_net()), "dynamic_net"))
        .unionByName(cases(case_values(views.dynamic_standalone()), "standalone_phases"))
        .unionByName(cases(phase_values(views.phases()), "standalone_phases"))
    )
    if stages:
        totals = _stage_totals(views).select(
            F.when(F.col("_part") == 1, F.lit("static_stages")).otherwise(F.lit("dynamic_stages")).alias("panel"),
            "label",
            "build",
            F.lit(None).cast("long").alias("line_no"),
            F.col("test_approach").alias("stage_approach"),
            F.col("test_tool").alias("stage_tool"),
            "runtime_s",
        )
        out = out.unionByName(totals)
    return out.select(*cols)


def report_runtime_series(views: LogViews, slices: int | None = None) -> DataFrame:
    """Runtime against build, one series per panel and label, numbered by build then line."""
    panels = views.panels
    # More rows make more slices, not larger ones, which bounds what one task sorts.
    n = slices or max(int(panels.sparkSession.conf.get("spark.sql.shuffle.partitions")), panels.count() // SLICE_ROWS + 1)
    ranked = position_within(panels, ["panel", "label"], ["build", "line_no", "stage_approach", "stage_tool"], "ord", n)
    return ranked.select("panel", "label", "ord", "build", "runtime_s")


def report_runtime_density(views: LogViews, points: int = 100) -> DataFrame:
    """Density curve of each panel and label, the data of a violin chart."""
    return density_curves(views.panels, ["panel", "label"], "runtime_s", points).select(
        "panel", "label", "point", "x", "density"
    )


def report_runtime_boxes(views: LogViews, panels: DataFrame | None = None) -> DataFrame:
    """Box-and-whisker figures per label for static stages and cases, standalone with phases, net.

    ``panels`` are the panels' values if other reports have them stored. Otherwise they are counted as they
    are built, and Spark skips what only the panel left out needs.
    """
    panels = runtime_panels(views) if panels is None else panels
    return box_statistics(panels.filter(F.col("panel") != "dynamic_stages"), ["panel", "label"], "runtime_s")


def report_cost_boxes(views: LogViews) -> DataFrame:
    """Box-and-whisker figures of cost per short label, shared-cycle cases apart from the rest."""
    costs = C.split_cost_panels(views.dynamic_costs())
    values = costs.select("panel", _short_label_of(costs).alias("label"), "cost_usd")
    return box_statistics(values, ["panel", "label"], "cost_usd")


def report_cycle_costs(log: DataFrame, rate_card: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Each closed cycle's fresh cost beside the stored costs of its rows.

    A cycle is billed once for its whole runtime, while each of its rows was billed on its own;
    ``cost_gap`` is the fresh cost minus the stored sum (null when a row has no stored cost).
    """
    tagged = scan_log(log, params.chunk_rows, complete_case=params.complete_case, cycles=True)
    cycles = priced_cycles(tagged.filter(F.col("complete")), rate_card, params.split_by)
    text = case_id_text(F.col("test_case"), F.col("test_cases"), F.lit(True))
    return cycles.select(
        "build",
        "apply_line_no",
        "destroy_line_no",
        short_case_label(text).alias("label"),
        "runtime_s",
        "cost_usd",
        "stored_cost_usd",
        (F.col("cost_usd") - F.col("stored_cost_usd")).alias("cost_gap"),
    )


BUILD_SHAPES = (("no runs", 0), ("lint-only", 1), ("static", 2), ("full", 3))


def build_shapes(log: DataFrame) -> DataFrame:
    """One row per build: ``shape`` by the highest approach it ran (approaches 1-3 lint-only,
    4 static, 5-6 full; none: no runs) and its duration in seconds from ``hh:mm:ss``."""
    parts = F.split(F.col("build_duration"), ":")
    seconds = (
        F.get(parts, 0).try_cast("long") * 3600 + F.get(parts, 1).try_cast("long") * 60 + F.get(parts, 2).try_cast("long")
    )
    per_build = normalize_log(log).groupBy("build").agg(
        F.max("test_approach").alias("_top"), F.min(seconds).alias("duration_s")
    )
    shape = (
        F.when(F.col("_top").isNull(), F.lit("no runs"))
        .when(F.col("_top") <= 3, F.lit("lint-only"))
        .when(F.col("_top") == 4, F.lit("static"))
        .otherwise(F.lit("full"))
    )
    return per_build.select("build", shape.alias("shape"), F.col("duration_s").cast("double").alias("duration_s"))


def report_build_durations(log: DataFrame) -> DataFrame:
    """Eight statistics of build duration per build shape, with the number of builds."""
    shapes = build_shapes(log)
    order = F.create_map(*[x for name, rank in BUILD_SHAPES for x in (F.lit(name), F.lit(rank))])
    groups = shapes.groupBy(F.col("shape").alias("label")).agg(F.count(F.lit(1)).alias("builds"))
    groups = groups.withColumn("ord", (order[F.col("label")] + 1).cast("int"))
    stats = summary_statistics(shapes.withColumnRenamed("shape", "label"), ["label"], "duration_s")
    return join_null_safe(groups, stats, ["label"], "left").select("label", "ord", "builds", *STAT_COLUMNS)


def label_measurements(views: LogViews) -> DataFrame:
    """The report labels of every row of the log with cycles collapsed."""
    folded = collapse_cycles(views.scanned, views.rate_card, views.params.split_by, views.modes)
    text = case_id_text(F.col("test_case"), F.col("test_cases"), F.col("is_cycle"))
    return folded.select(
        "line_no",
        case_label(text, F.col("test_approach")).alias("label"),
        short_case_label(text).alias("short_label"),
        phase_label(F.col("test_tool")).alias("phase_label"),
        stage_label(F.col("test_tool"), F.col("test_approach")).alias("stage_label"),
    )


# ------------------------------------------------------------ entry points


def avg_runtime_report(views: LogViews) -> DataFrame:
    """All average reports of one log, stacked with a ``report`` column."""
    stage = report_stage_runtime(views).withColumn("report", F.lit("stage_runtime"))
    case = report_case_runtime(views).withColumn("report", F.lit("case_runtime"))
    cost = report_case_cost(views).withColumn("report", F.lit("case_cost"))
    cohort = report_runtime_by_cohort(views).withColumn("report", F.lit("runtime_by_cohort"))
    out = stage.unionByName(case, allowMissingColumns=True)
    out = out.unionByName(cost, allowMissingColumns=True)
    out = out.unionByName(cohort, allowMissingColumns=True)
    return out.select(
        "report", "panel", "label", "test_approach", "test_tool", "test_case", "avg_runtime_s", "avg_cost_usd", "ord"
    )


def runtime_distribution_report(views: LogViews) -> DataFrame:
    """All runtime distribution outputs of one log, stacked with an ``output`` column.

    Statistics tables (case and stage), series, density curves and box figures share the views,
    so one run scans and folds the log once per shared plan fragment.
    """
    parts = [
        report_case_distribution(views).withColumn("output", F.lit("case_distribution")),
        report_stage_distribution(views).withColumn("output", F.lit("stage_distribution")),
        report_runtime_series(views).withColumn("output", F.lit("runtime_series")),
        report_runtime_density(views).withColumn("output", F.lit("runtime_density")),
        report_runtime_boxes(views, views.panels).withColumn("output", F.lit("runtime_boxes")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def cost_distribution_report(views: LogViews) -> DataFrame:
    """The cost statistics and cost box figures of one log, stacked with an ``output`` column."""
    stats = report_cost_distribution(views).withColumn("output", F.lit("cost_distribution"))
    boxes = report_cost_boxes(views).withColumn("output", F.lit("cost_boxes"))
    return stats.unionByName(boxes, allowMissingColumns=True)


# ---------------------------------------------------------------- costs per build


def report_build_cost(views: LogViews) -> DataFrame:
    """Fresh cost of every complete build: each closed cycle priced once, other dynamic runs alone.

    ``unpriced`` counts the cycles and runs without a cost, because a runtime is missing.
    """
    cycle = F.col("is_cycle")
    priced = views.folded.where(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES)).select(
        "build", "is_cycle", F.when(cycle, F.col("cost_usd")).otherwise(price_expr(F.col("runtime_s"), views.modes)).cast("decimal(28,5)").alias("cost")
    )
    costs = priced.groupBy("build").agg(
        F.count_if(cycle).alias("cycles"),
        F.count_if(~cycle).alias("runs"),
        F.count_if(F.col("cost").isNull()).alias("unpriced"),
        F.sum(F.when(cycle, F.col("cost"))).alias("cycle_cost_usd"),
        F.sum(F.when(~cycle, F.col("cost"))).alias("run_cost_usd"),
        F.sum("cost").alias("cost_usd"),
    )
    builds = views.complete.groupBy("build").agg(F.min("build_start").alias("build_start")).join(costs, "build", "left")
    slices = int(builds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = position_within(builds.withColumn("_all", F.lit(0)), ["_all"], ["build"], "ord", slices)
    return placed.select(
        "build",
        "ord",
        "build_start",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("cycles", "runs", "unpriced")],
        *[F.col(c).cast("double").alias(c) for c in ("cycle_cost_usd", "run_cost_usd", "cost_usd")],
    )


def report_category_cost(views: LogViews) -> DataFrame:
    """Mean runtime and cost of finding each defect category, by test approach.

    A dynamic run inside a closed cycle carries its share of the deployment: the runtimes of apply and
    destroy, and the cost of the whole cycle, are divided by the number of test cases in the cycle. Other
    dynamic runs stand alone, and static runs cost nothing. A run whose share is unknown, because a
    runtime is missing, counts as a run but not in the mean.
    """
    phase = F.col("test_tool").isin(S.APPLY_TOOL, S.DESTROY_TOOL)
    cycles = views.complete.where("closed").groupBy("build", "cycle_apply").agg(
        F.when(F.count("runtime_s") == F.count("*"), F.sum("runtime_s")).alias("_whole"),
        F.when(F.count(F.when(phase, F.col("runtime_s"))) == F.count_if(phase), F.sum(F.when(phase, F.col("runtime_s")))).alias("_phases"),
        F.count_if(~F.coalesce(phase, F.lit(False)) & (F.col("test_case") != S.NO_ID)).alias("_cases"),
    )
    run = (F.col("test_case") != S.NO_ID) & F.col("test_approach").isin(*S.DYNAMIC_APPROACHES) & ~F.coalesce(phase, F.lit(False))
    runs = views.complete.where(run).withColumn("cycle_apply", F.when(F.col("closed"), F.col("cycle_apply")))
    shared = F.col("_cases").isNotNull()
    dynamic = runs.join(cycles, ["build", "cycle_apply"], "left").select(
        "build",
        "defect_category",
        "test_approach",
        F.when(shared, F.col("runtime_s") + F.col("_phases") / F.col("_cases")).otherwise(F.col("runtime_s")).alias("runtime_s"),
        price_expr(F.when(shared, F.col("_whole")).otherwise(F.col("runtime_s")), views.modes, F.coalesce("_cases", F.lit(1))).alias("cost_usd"),
    )
    static = views.static_cases().select("build", "defect_category", "test_approach", "runtime_s", F.lit(None).cast("double").alias("cost_usd"))
    # Totals per build first, so that builds are counted without a second shuffle of the runs.
    group = ["defect_category", "test_approach"]
    per_build = static.unionByName(dynamic).groupBy(*group, "build").agg(
        F.count("*").alias("runs"),
        *[f(c).alias(f"_{n}_{c}") for c in ("runtime_s", "cost_usd") for n, f in (("sum", F.sum), ("n", F.count))],
    )
    mean = lambda c: F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(f"avg_{c}")
    return per_build.groupBy(*group).agg(F.sum("runs").alias("runs"), F.count("*").alias("builds"), mean("runtime_s"), mean("cost_usd"))


def report_leaked_deployments(log: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Builds without a destroy after their last apply, and what the deployment had cost by their end.

    ``runtime_s`` sums the apply and all rows after it; it is null, like the cost, if one has no runtime.
    """
    last = lambda tool: F.max(F.when(F.col("test_tool") == tool, F.col("line_no")))
    ends = log.where(F.col("test_tool").isin(S.APPLY_TOOL, S.DESTROY_TOOL)).groupBy("build").agg(
        last(S.APPLY_TOOL).alias("apply_line_no"), last(S.DESTROY_TOOL).alias("_destroyed")
    )
    leaks = ends.where("apply_line_no is not null and (_destroyed is null or _destroyed < apply_line_no)").drop("_destroyed")
    runtime = F.when(~F.isnan("runtime_s"), F.col("runtime_s"))
    # Rows stream past a hash table of the leaks and into one of sums, so no task sorts its part of the log.
    # A text among the sums would have them sorted all the same: it comes from the apply's row alone.
    leaks = leaks.hint("shuffle_hash")
    after = log.select("build", "line_no", "runtime_s").join(leaks, "build").where("line_no >= apply_line_no").groupBy("build", "apply_line_no").agg(
        F.count_if(F.col("line_no") != F.col("apply_line_no")).cast("int").alias("runs"),
        F.when(F.count(runtime) == F.count("*"), F.round(F.sum(runtime), 3)).alias("runtime_s"),
    )
    applies = log.where(F.col("test_tool") == S.APPLY_TOOL).select("build", F.col("line_no").alias("apply_line_no"), "revision", "build_start")
    at_apply = applies.join(leaks, ["build", "apply_line_no"]).groupBy("build", "apply_line_no").agg(F.max("revision").alias("revision"), F.max("build_start").alias("build_start"))
    after = after.join(at_apply, ["build", "apply_line_no"]).select("build", "apply_line_no", "revision", "build_start", "runs", "runtime_s")
    return after.withColumn("cost_usd", price_expr(F.col("runtime_s"), billing_modes(rate_card)))
