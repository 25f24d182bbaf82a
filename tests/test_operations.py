"""Reports on how builds ran, other file generations, and the whole refresh; all builds are made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.plans import jobs as J
from runcost.plans import operations as O
from runcost.plans.convert import convert_generations, convertible_versions
from tests.helpers import log_frame, rate_card

FOLDER = "jobs/infra-tests/builds"
LANDED = dt.datetime(2026, 1, 1)
HEADER = S.V3_HEADER.removesuffix(S.METADATA_HEADER_SUFFIX)
MILLIS = "build,defect_category,test_case,test_approach,test_tool,runtime(millis)"


def _archive(build, *lines, header=HEADER):
    return f"{FOLDER}/{build}/archive/measurements.csv", "\n".join([header, *lines]), LANDED


def _record(build, result):
    return f"{FOLDER}/{build}/build.xml", f"<result>{result}</result><sha1>0123456789</sha1><startTime>0</startTime>", LANDED


def test_overlapping_builds(spark):
    """Minutes of a day: 1 runs 0-10, 2 runs 5-8, 3 runs 7-12, 4 starts as 3 ends, 5 ends long after; 6 deploys nothing."""
    spans = {1: (0, 10), 2: (5, 3), 3: (7, 5), 4: (12, 1), 5: (30, 100 * 60), 6: (0, 60)}
    rows = [
        {"build": b, "test_approach": 3 if b == 6 else 5, "build_start": 20230101000000 + at * 100, "build_duration": f"{m // 60:02d}:{m % 60:02d}:00"}
        for b, (at, m) in spans.items()
    ]
    rows += [{"build": 7, "test_approach": 5, "build_start": 20231341000000}, {"build": 1, "build_start": None, "build_duration": "x"}]
    got = {r.build: (r.duration_s, r.overlaps, r.overlap_s) for r in O.find_overlapping_builds(log_frame(spark, rows)).collect()}
    assert got == {1: (600, 2, 300), 2: (180, 2, 180), 3: (300, 2, 180), 4: (60, 0, 0), 5: (360_000, 0, 0)}


def test_overlaps_of_many_builds_in_one_week(spark):
    """Sixty thousand made-up builds start ten seconds apart and run for 25: the work must not grow with their square."""
    n = 60_000
    start = F.date_format(F.timestamp_seconds(F.col("id") * 10 + 1_672_617_600), "yyyyMMddHHmmss").cast("long")
    empty = log_frame(spark, [{"build": 1}]).limit(0)
    rows = spark.range(n).select(F.col("id").alias("build"), F.lit(5).alias("test_approach"), start.alias("build_start"), F.lit("00:00:25").alias("build_duration"))
    began = time.monotonic()
    got = O.find_overlapping_builds(empty.unionByName(rows, allowMissingColumns=True)).groupBy("duration_s", "overlaps", "overlap_s").count().collect()
    assert {tuple(r) for r in got} == {(25, 4, 25, n - 4), (25, 2, 15, 2), (25, 3, 25, 2)}
    assert time.monotonic() - began < 60


def test_cost_by_result(spark):
    archives = [
        _archive(1, "1,NA,NA,5,terraform apply,100,NA", "1,1,4,5,terraform test,10,9.9", "1,NA,NA,5,terraform destroy,50,NA", "1,1,5,4,pytest,3,NA"),
        _archive(2, "2,1,11,6,terratest,160,NA", "20,1,11,6,terratest,160,NA"),
        _archive(3, "3,1,5,4,pytest,3,NA"),
        _archive(4, "4,1,11,6,terratest,160", header=MILLIS),
    ]
    records = [_record(1, "SUCCESS"), _record(2, "FAILURE"), _record(3, "ABORTED"), _record(4, "FAILURE")]
    registry = spark.createDataFrame([(3, S.V3_HEADER)], S.SCHEMA_REGISTRY)
    frames = [spark.createDataFrame(rows, S.LANDED_FILE) for rows in ([*archives, (f"{FOLDER}/5/archive/x.csv", "", LANDED)], records)]
    got = {r["result"]: tuple(r)[1:] for r in O.report_cost_by_result(*frames, registry, rate_card(spark)).collect()}
    cost = round((0.1 * 160 + 0.036 * 600 + 0.05 * 3600) / 3600, 5)
    half = pytest.approx(0.5)
    assert got == {"SUCCESS": (1, 1, cost, half), "FAILURE": (2, 1, cost, half), "ABORTED": (1, 1, None, None), None: (1, 0, None, None)}


def test_other_generations_are_converted(spark):
    headers = {2: MILLIS + S.METADATA_HEADER_SUFFIX, 3: S.V3_HEADER, 4: S.V3_HEADER.replace("seconds", "secs"), 5: "a,b" + S.METADATA_HEADER_SUFFIX}
    assert convertible_versions(headers) == {2: (False, True), 4: (True, False)}
    log = log_frame(spark, [{"build": 1, "test_case": 4, "test_approach": 5, "test_tool": "terraform test", "runtime_s": t} for t in (8.0, 12.0)])
    lines = [(2, "9,1,4,5,terraform test,300"), (2, "9,1,4,5,terraform test,301"), (2, "9,NA,NA,3,tfsec,7"), (4, "9,1,4,5,terraform test,5000,0.5"), (5, "9,1")]
    schema = "schema_version int, build long, seq int, line string, revision string, build_start long, build_duration string"
    rows = spark.createDataFrame([(v, 9, i, line, None, None, None) for i, (v, line) in enumerate(lines)], schema)
    got = convert_generations(rows, spark.createDataFrame(list(headers.items()), S.SCHEMA_REGISTRY), log, rate_card(spark)).orderBy("seq").collect()
    price = lambda s: round((0.1 * s + 0.036 * 600 + 0.05 * 3600) / 3600, 5)
    assert [(r.seq, r.runtime_s, r.cost_usd) for r in got] == [(0, 300.0, price(300)), (1, 0.301, price(0)), (2, 0.007, None), (3, 5000.0, 0.5)]


def test_refreshed_reports_do_not_depend_on_when_builds_land(spark, scratch):
    """Build 141 stands in the log twice; 142 and 143 land later, at once or one after the other."""
    run = {"defect_category": 1, "test_case": 5, "test_approach": 4, "test_tool": "pytest"}
    log = log_frame(spark, [{"build": 141, "runtime_s": 2.0, **run}] * 2)
    archives = [_archive(142, "142,1,6,4,pytest,5,NA"), _archive(143, "143,1,6,4,pytest,11,NA")]
    tables = {"measurement_log": log, "rate_card": rate_card(spark), "schema_registry": spark.createDataFrame([(3, S.V3_HEADER)], S.SCHEMA_REGISTRY)}
    for folder, n in (("one", 1), ("both", 2)):
        landed = {"archive_files": archives[:n], "build_records": [_record(142 + i, "SUCCESS") for i in range(n)]}
        for name, table in (tables | {k: spark.createDataFrame(v, S.LANDED_FILE) for k, v in landed.items()}).items():
            table.write.parquet(f"{scratch}/{folder}/{name}.parquet")
    rows = lambda folder, warehouse: sorted((r.report, r.label, r.avg_runtime_s) for r in J.refresh_reports(spark, f"{scratch}/{folder}", f"{scratch}/{warehouse}").collect())
    once = rows("both", "a")
    assert once == [("cases", "TC5 (TA4)", 2.0), ("cases", "TC6 (TA4)", 8.0), ("stages", "pytest (TA4)", 6.0)]
    assert rows("one", "b") == [("cases", "TC5 (TA4)", 2.0), ("cases", "TC6 (TA4)", 5.0), ("stages", "pytest (TA4)", 3.5)]
    assert rows("both", "b") == once and rows("both", "b") == once
