"""Loading a log from text files, and checks of the log; all builds are made up for the tests."""

import datetime as dt

import pytest

from runcost import schema as S
from runcost.plans import reports as R
from runcost.plans.jobs import load_merged_csv
from runcost.plans.verify import flag_slow_builds, verify_log
from runcost.sources.merged_csv import read_log_csv, write_log_csv
from runcost.sources.tables import read_table
from tests.helpers import cycle_rows, log_frame, rate_card

NAN = float("nan")


def test_csv_folder_is_loaded_as_written(spark, scratch):
    tools = ["tfsec", " terraform fmt ", 'a "quoted", tool', None, "Ünit", "\\", "#x"]
    rows = [
        {"line_no": 3 * i + 1, "build": 5 + i % 2, "test_tool": tools[i % 7], "runtime_s": [0.1 + 0.2, NAN, None, 1e-7][i % 4], "revision": "0012345"}
        for i in range(200)
    ]
    log = log_frame(spark, rows).repartition(7)
    write_log_csv(log, f"{scratch}/measurement_log.csv")
    got = load_merged_csv(spark, f"{scratch}/measurement_log.csv").orderBy("line_no").collect()
    assert [(r.build, r.seq, r.test_tool, r.runtime_s, r.revision, r.test_case) for r in got] == [
        (r["build"], i // 2 + 1, r["test_tool"], None if r["runtime_s"] != r["runtime_s"] else r["runtime_s"], "0012345", None)
        for i, r in enumerate(rows)
    ]
    # A folder of tables may hold the log in this form, for every report to read.
    assert read_table(spark, scratch, "measurement_log").count() == 200


def test_csv_rows_meet_their_block_without_a_shuffle(spark, scratch):
    # Rows come twice, over several files; those without a build are loaded but have no position in one.
    rows = [{"line_no": i + 1, "build": [5, 6, None][i // 2 % 3], "test_tool": f"t{i // 2}"} for i in range(120)]
    write_log_csv(log_frame(spark, rows).repartition(3), f"{scratch}/log")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        log = read_log_csv(spark, f"{scratch}/log")
        plan = log._jdf.queryExecution().sparkPlan().toString()
        loaded = [(r.build, r.test_tool) for r in log.orderBy("line_no").collect()]
        numbered = [(r.build, r.seq, r.test_tool) for r in load_merged_csv(spark, f"{scratch}/log").orderBy("line_no").collect()]
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert loaded == [(r["build"], r["test_tool"]) for r in rows]
    assert numbered == [(r["build"], i // 6 * 2 + i % 2 + 1, r["test_tool"]) for i, r in enumerate(rows) if r["build"]]


def _builds(spark, blocks):
    """A log whose rows of all builds alternate; each text gives a build's rows, equal letters for equal rows."""
    rows = [(i, b, letter) for b, text in blocks.items() for i, letter in enumerate(text)]
    return log_frame(spark, [{"line_no": 10 * n + 1, "build": b, "test_tool": x if i % 2 else f"{x} ", "runtime_s": NAN} for n, (i, b, x) in enumerate(sorted(rows))])


def _shortest(text):
    return next(len(text) // p for p in range(1, len(text) + 1) if text == text[:p] * (len(text) // p) and len(text) % p == 0)


LANDED = dt.datetime(2026, 1, 1)


def test_log_is_verified_against_archives(spark):
    header = S.V3_HEADER.removesuffix(S.METADATA_HEADER_SUFFIX)
    body = "\n".join([header, "7,6,NA,3,tfsec,7,NA", "7,6,NA,3,tfsec,7.0,NA", "7,1,4,5,pytest,3,0.5", "70,1,4,5,pytest,3,0.5"])
    folder = "jobs/infra-tests/builds"
    archives = [(f"{folder}/7/archive/measurements.csv", body, LANDED), (f"{folder}/8/archive/measurements.csv", header, LANDED)]
    archives.append((f"{folder}/9/archive/measurements.csv", "other,header\n9,1", LANDED))
    record = "<sha1>0123456789</sha1><startTime>1698512153999</startTime><duration>1500</duration>"
    meta = {"revision": "0123456", "build_start": 20231028165553, "build_duration": "00:00:02"}
    tfsec = {"build": 7, "defect_category": 6, "test_approach": 3, "test_tool": "tfsec", "runtime_s": 7.0, **meta}
    rows = [tfsec, {**tfsec, "test_case": -1, "cost_usd": NAN}, tfsec, {**tfsec, "runtime_s": 8.0}, {"build": 7, **meta}, {"build": 8}, {"build": 9}]
    registry = spark.createDataFrame([(3, S.V3_HEADER)], S.SCHEMA_REGISTRY)
    records = spark.createDataFrame([(f"{folder}/7/build.xml", record, LANDED)], S.LANDED_FILE)
    found = verify_log(log_frame(spark, rows), spark.createDataFrame(archives, S.LANDED_FILE), records, registry)
    assert sorted(tuple(r) for r in found.collect()) == [(7, 2, 2, 1, True), (8, 0, 0, 0, None)]
    late = [{**tfsec, "revision": None}, tfsec]
    found = verify_log(log_frame(spark, late), spark.createDataFrame(archives, S.LANDED_FILE), records, registry)
    assert [tuple(r) for r in found.collect()] == [(7, 2, 0, 1, False)]


def test_new_builds_are_compared_with_history(spark):
    stage = {"test_approach": 3, "test_tool": "tfsec"}
    history = log_frame(spark, [{"build": b, "runtime_s": float(t), **stage} for b, t in enumerate([10, 11, 12, 13, 14])])
    new = [{"build": 90 + i, "runtime_s": t, **stage} for i, t in enumerate([17.0, 17.5, 8.0, 7.5])]
    new.append({"build": 90, "runtime_s": 5.0, "test_approach": 3, "test_tool": "tfsec "})
    got = {(r.build, r.test_tool): tuple(r)[3:] for r in flag_slow_builds(log_frame(spark, new), history).collect()}
    figures = (5, 12.0, 8.0, 16.0)
    assert got == {
        (90, "tfsec"): (17.0, *figures, "slow"),
        (91, "tfsec"): (17.5, *figures, "slow"),
        (92, "tfsec"): (8.0, *figures, "usual"),
        (93, "tfsec"): (7.5, *figures, "fast"),
        (90, "tfsec "): (5.0, 0, None, None, None, "unknown"),
    }


def test_category_cost_shares_deployments(spark):
    """Build 200: a cycle with cases 4 and 9, a lone case 14, and a static case."""
    rows = cycle_rows(200, "A:100 4/1:10 9/3:20 D:50 14/8:90")
    rows.append({"line_no": 6, "build": 200, "defect_category": 1, "test_case": 5, "test_approach": 4, "test_tool": "pytest", "runtime_s": 2.0})
    rows += cycle_rows(201, "A:100 4/1:10 D:50", 10)  # not complete: no case 14
    got = {(r.defect_category, r.test_approach): tuple(r)[2:] for r in R.report_category_cost(R.LogViews(log_frame(spark, rows), rate_card(spark))).collect()}
    # 180 s: 0.1 x 180, 0.036 x 600 and 0.05 x 3600 dollar-seconds an hour; 90 s alone costs 0.1 x 90 in the first.
    cycle, alone = round((18 + 21.6 + 180) / 3600 / 2, 5), round((9 + 21.6 + 180) / 3600, 5)
    assert got == {
        (1, 5): (1, 1, 85.0, pytest.approx(cycle)),
        (3, 5): (1, 1, 95.0, pytest.approx(cycle)),
        (8, 5): (1, 1, 90.0, pytest.approx(alone)),
        (1, 4): (1, 1, 2.0, None),
    }
