"""Report semantics on small made-up logs: stage means, cohort thresholds, ordering, chunking."""

import os

import pytest

from runcost.operators.positions import position_within
from runcost.plans import reports as R
from runcost.sources.log import scan_log
from tests.helpers import cycle_rows, log_frame, rate_card


def views(spark, rows, **params):
    return R.LogViews(log_frame(spark, rows), rate_card(spark), R.ReportParams(**params))


def test_stage_mean_is_mean_of_build_totals(spark):
    rows = [
        {"build": 141, "test_approach": 3, "test_tool": "tfsec", "runtime_s": 2.0},
        {"build": 141, "test_approach": 3, "test_tool": "tfsec", "runtime_s": 4.0},
        {"build": 142, "test_approach": 3, "test_tool": "tfsec", "runtime_s": 10.0},
    ]
    (row,) = R.report_stage_runtime(views(spark, rows)).collect()
    assert (row.label, row.avg_runtime_s) == ("tfsec (TA3)", 8.0)


def test_net_and_standalone_threshold(spark):
    rows = [
        {"build": 1, "test_case": 14, "test_approach": 6, "test_tool": "terratest", "runtime_s": 60.0},
        {"build": 1, "test_case": 3, "test_approach": 5, "test_tool": "terraform test", "runtime_s": 61.0},
        {"build": 1, "test_case": 3, "test_approach": 5, "test_tool": "terraform test", "runtime_s": None},
    ]
    v = views(spark, rows)
    assert [r.runtime_s for r in v.dynamic_net().collect()] == [60.0]
    assert [r.runtime_s for r in v.dynamic_standalone().collect()] == [61.0]


def test_case_runtime_orders_cases_then_phases(spark):
    rows = cycle_rows(150, "A:900 9/3:4 4/1:3 7/2:5 D:600") + [
        {"build": 150, "test_case": 14, "test_approach": 6, "test_tool": "terratest", "runtime_s": 1700.0, "line_no": 10},
        {"build": 150, "test_case": 12, "test_approach": 4, "test_tool": "pytest", "runtime_s": 5.0, "line_no": 11},
    ]
    got = [(r.ord, r.label) for r in R.report_case_runtime(views(spark, rows)).orderBy("ord").collect()]
    # Inner runs are short, so they also count as net runs, unfolded.
    assert got == [
        (1, "TC12 (TA4)"),
        (2, "TC4 (TA5)"),
        (3, "TC7 (TA5)"),
        (4, "TC9 (TA5)"),
        (5, "TC4,7,9 (TA5)"),
        (6, "TC14 (TA6)"),
        (7, "deploy"),
        (8, "destroy"),
    ]


@pytest.mark.parametrize("chunk_rows", [1, 3, 1 << 20])
def test_scan_does_not_depend_on_chunk_size(spark, chunk_rows):
    rows = cycle_rows(5, "D:1 A:10 4/1:1 D:5 A:3 7/2:2 A:4 D:6 D:1", start_line=100) + cycle_rows(6, "A:10 4/1:1", start_line=3)
    got = scan_log(log_frame(spark, rows), chunk_rows, complete_case=4, cycles=True)
    result = sorted((r.line_no, r.seq, r.cycle_no, r.closed, r.complete) for r in got.collect())
    base = scan_log(log_frame(spark, rows), 1 << 20, complete_case=4, cycles=True)
    expected = sorted((r.line_no, r.seq, r.cycle_no, r.closed, r.complete) for r in base.collect())
    assert result == expected
    by_line = {r[0]: r for r in result}
    assert by_line[100][2:4] == (None, None)
    assert by_line[101][2:4] == (1, True) and by_line[103][2:4] == (1, True)
    assert by_line[104][2:4] == (2, False) and by_line[106][2:4] == (3, True) and by_line[108][2:4] == (None, None)
    assert by_line[3][1] == 1 and by_line[3][4] is True and by_line[100][4] is True


def test_stage_trend_orders_revisions_by_first_build(spark):
    # Static tfsec runs of builds above the cutoff; builds 150 and 153 share revision "b".
    def row(build, revision, runtime):
        return {"build": build, "revision": revision, "test_approach": 3, "test_tool": "tfsec", "runtime_s": runtime}

    log = log_frame(
        spark,
        [
            row(100, "old", 99.0),  # below the static cutoff: not counted
            row(150, "b", 4.0),
            row(150, "b", 2.0),
            row(151, "a", 10.0),
            row(152, None, 7.0),
            row(153, "b", 8.0),
            row(154, "c", 5.0),
            row(154, "d", 1.0),  # a build counts under its least revision of the stage
            row(155, "a", None),  # no runtime: not a stage row
            row(156, None, 2.0),  # a missing revision beside a present one: the build counts under "e"
            row(156, "e", 3.0),
        ],
    )
    views = R.LogViews(log, rate_card(spark))
    got = [tuple(r) for r in R.report_stage_trend(views).orderBy("ord").select("revision", "first_build", "builds", "avg_runtime_s", "ord", "delta_s").collect()]
    assert got == [
        ("b", 150, 2, 7.0, 1, None),
        ("a", 151, 1, 10.0, 2, 3.0),
        (None, 152, 1, 7.0, 3, -3.0),
        ("c", 154, 1, 6.0, 4, -1.0),
        ("e", 156, 1, 5.0, 5, -1.0),
    ]
    labels = {r.label for r in R.report_stage_trend(views).collect()}
    assert labels == {"tfsec (TA3)"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["case", "stage", "cost"])
def test_approximate_distribution_keeps_exact_moments(spark, data_root, folder, kind):
    from runcost.plans import jobs as J

    exact_job = getattr(J, f"report_{kind}_distribution")
    approx_job = getattr(J, f"approx_{kind}_distribution")
    data_dir = f"{data_root}/{folder}"
    exact = {r.label: r for r in exact_job(spark, data_dir).collect()}
    approx = {r.label: r for r in approx_job(spark, data_dir).collect()}
    assert set(approx) == set(exact) and exact
    for label, a in approx.items():
        e = exact[label]
        assert a.ord == e.ord
        for name in ("mean", "min", "max", "std"):
            x, y = getattr(a, name), getattr(e, name)
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-12), (label, name)
        if e.min is None:
            assert a.q1 is None and a.median is None and a.q3 is None
        else:
            assert e.min <= a.q1 <= a.median <= a.q3 <= e.max
            assert a.iqr == pytest.approx(a.q3 - a.q1)


def test_build_cost_prices_cycles_once_and_other_runs_alone(spark):
    final = {"build": 150, "test_case": 14, "test_approach": 6, "test_tool": "terratest"}
    rows = cycle_rows(150, "A:900 9/3:4 D:896") + [final | {"line_no": 10, "runtime_s": 1800.0}, final | {"line_no": 11}]
    rows += cycle_rows(151, "A:900 D:600", start_line=20)
    (row,) = R.report_build_cost(views(spark, rows)).collect()
    assert (row.build, row.ord, row.cycles, row.runs, row.unpriced) == (150, 1, 1, 2, 1)
    assert (row.cycle_cost_usd, row.run_cost_usd, row.cost_usd) == (0.118, 0.118, 0.236)


def test_leaked_deployments_end_without_a_destroy(spark):
    rows = cycle_rows(1, "A:900 9/3:4 D:600")
    rows += cycle_rows(2, "D:5 A:900 9/3:900", start_line=10)
    rows += cycle_rows(3, "A:900 A:900 D:600", start_line=20)
    rows += cycle_rows(4, "A:900 D:600 A:nan", start_line=30)
    got = R.report_leaked_deployments(log_frame(spark, rows), rate_card(spark)).orderBy("build").collect()
    assert [(r.build, r.apply_line_no, r.runs, r.runtime_s, r.cost_usd) for r in got] == [(2, 11, 1, 1800.0, 0.118), (4, 32, 0, None, None)]


def test_leaked_deployments_sort_no_log_rows(spark):
    """The whole log meets the leaks, and is summed, in hash tables, also where the leaks are too many to broadcast."""
    rows = log_frame(spark, cycle_rows(1, "A:900 9/3:4"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        report = R.report_leaked_deployments(rows, rate_card(spark))
        plan = report._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    sums = next(line for line in plan.splitlines() if "partial_sum" in line)
    assert "HashAggregate" in sums and plan.count("ShuffledHashJoin") == 2


def test_longer_series_take_more_slices(spark, monkeypatch):
    used = []

    def spy(df, group, order, name, slices):
        used.append(slices)
        return position_within(df, group, order, name, slices)

    monkeypatch.setattr(R, "position_within", spy)
    monkeypatch.setattr(R, "SLICE_ROWS", 5)
    rows = [row for build in range(200, 260) for row in cycle_rows(build, "A:900 9/3:4 D:600", start_line=10 * build)]
    views = R.LogViews(log_frame(spark, rows), rate_card(spark))
    series = R.report_runtime_series(views).collect()
    assert len(series) >= 60 and used == [len(series) // 5 + 1]
    for label in {(r.panel, r.label) for r in series}:
        own = sorted((r.ord, r.build) for r in series if (r.panel, r.label) == label)
        assert [o for o, _ in own] == list(range(1, len(own) + 1)) and [b for _, b in own] == sorted(b for _, b in own)


def test_stored_panels_fold_cycles_once(spark, monkeypatch, scratch):
    plans = []

    def spy(views):
        panels = build(views)
        plans.append(panels._jdf.queryExecution().optimizedPlan().toString())
        return panels

    build = R.runtime_panels
    monkeypatch.setattr(R, "runtime_panels", spy)
    rows = [row for number in range(200, 210) for row in cycle_rows(number, "A:900 9/3:4 14/3:80 D:600 14/2:700", start_line=10 * number)]
    # Runs without a runtime, tool or approach, and a build whose rows come twice.
    rows += [{**rows[4], "line_no": 5000 + i, **odd} for i, odd in enumerate(({"runtime_s": None}, {"test_tool": None}, {"test_approach": None}, {"test_case": None}))]
    rows += [{**row, "line_no": row["line_no"] + 6000} for row in rows[:5]]
    log = log_frame(spark, rows)
    stored = R.LogViews(log, rate_card(spark), materialize_dir=f"{scratch}/views").panels
    direct = R.LogViews(log, rate_card(spark)).panels
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, direct.collect()))
    assert {r.panel for r in stored.collect()} == {"dynamic_net", "standalone_phases", "dynamic_stages"}
    assert ["collect_list" in plan for plan in plans] == [False, True]


def test_positions_shuffle_the_rows_once(spark):
    # Some rows come twice, have no group or nothing to order by; each still has a place of its own.
    rows = [(group, at, i) for i, (group, at) in enumerate([(g, a) for g in ("a", None, "b") for a in (None, *range(40), 7, 7)])]
    df = spark.createDataFrame(rows, "g string, at int, id int")
    placed = position_within(df, ["g"], ["at"], "ord", 5)
    plan = placed._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = placed.collect()
    assert sorted(r.id for r in got) == list(range(len(rows)))
    for group in ("a", None, "b"):
        own = sorted((r.ord, -1 if r["at"] is None else r["at"]) for r in got if r.g == group)
        assert own == list(enumerate([-1, *sorted([*range(40), 7, 7])], 1))



def test_boxes_count_values_as_panels_are_built(spark, scratch):
    rows = [row for number in range(200, 206) for row in cycle_rows(number, "A:900 9/3:4 14/3:80 D:600 14/2:700", start_line=10 * number)]
    # Runs without a runtime, tool, approach or case, and rows that come twice.
    rows += [{**rows[4], "line_no": 5000 + i, **odd} for i, odd in enumerate(({"runtime_s": None}, {"test_tool": None}, {"test_approach": None}, {"test_case": None}))]
    rows += [{**row, "test_approach": 3, "line_no": row["line_no"] + 6000} for row in rows[:5] + rows[:5]]
    views = R.LogViews(log_frame(spark, rows), rate_card(spark), materialize_dir=f"{scratch}/views")
    boxes = R.report_runtime_boxes(views)
    got = sorted(map(repr, boxes.collect()))
    plan = boxes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # One scan per cohort (cases: static, net, standalone; cycles, phases, static stages), and values counted once for three uses.
    assert plan.count("FileScan") == 6 and plan.count("ReusedExchange") == 2
    assert os.listdir(f"{scratch}/views") == ["scanned_log"]
    assert got == sorted(map(repr, R.report_runtime_boxes(views, views.panels).collect()))
    assert {r.panel for r in boxes.collect()} == {"static_cases", "static_stages", "dynamic_net", "standalone_phases"}
