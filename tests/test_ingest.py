"""Collection of landed build folders: gates, versions, audit, idempotent writes, CSV round trip.

The build folders, measurement files and build records here are made up for the tests.
"""

import datetime as dt
import glob
import os
import re

import pytest

from runcost import schema as S
from runcost.operators.cohorts import filter_build_range
from runcost.operators.ingest import entry_count_gate, schema_versions, select_builds
from runcost.sources import archives as A
from tests.helpers import log_frame, rate_card

V3 = "build,defect_category,test_case,test_approach,test_tool,runtime(seconds),costs(USD)"
V2 = "build,defect_category,test_case,test_approach,test_tool,runtime(millis)"
ROOT = "jobs/infra-tests/builds"
LANDED = dt.datetime(2026, 1, 1)


def record(build, result="SUCCESS", sha="0123456789abcdef", start=1698512153999, duration=1500):
    return (
        f"{ROOT}/{build}/build.xml",
        f"<build><actions><result>Step failed</result></actions><sha1>{sha}</sha1>"
        f"<startTime>{start}</startTime><result>{result}</result><duration>{duration}</duration></build>",
        LANDED,
    )


def measurements(build, header, body_lines, end="\n"):
    return (f"{ROOT}/{build}/archive/measurements.csv", header + end + end.join(body_lines) + (end if body_lines else ""), LANDED)


def landed_archives(spark):
    rows = [
        measurements(140, V3, ["140,6,NA,3,tfsec,7,NA", "140,2,1,5,terraform test,4,0.1", "1400,6,NA,3,tfsec,7,NA"]),
        measurements(141, V3.replace("USD", "$"), ["141,6,NA,3,tfsec,0,NA", "141,8,NA,1,terraform fmt,0,NA"], end="\r\n"),
        measurements(142, "  " + V2 + " \t", ["142,6,NA,3,tfsec,8"]),
        measurements(143, V3.replace("seconds", "secs"), ["143,6,NA,3,tfsec,9,NA"]),
        measurements(144, V3, []),
        (f"{ROOT}/144/archive/results.csv", "x", LANDED),
        (f"{ROOT}/144/archive/a.csv", "x", LANDED),
        measurements(145, V3, ["145,6,NA,3,tfsec,9,NA"]),
        measurements(146, V3, ["146,6,NA,3,tfsec,9,NA"]),
    ]
    return spark.createDataFrame(rows, S.LANDED_FILE)


def landed_records(spark):
    rows = [record(140), record(141), record(142), record(143), record(144), record(145, result="FAILURE"), record(147)]
    return spark.createDataFrame(rows, S.LANDED_FILE)


def base_registry(spark):
    return spark.createDataFrame([(2, V2 + S.METADATA_HEADER_SUFFIX), (3, S.V3_HEADER)], S.SCHEMA_REGISTRY)


def merged_log(spark):
    return log_frame(spark, [{"build": 146}])


def test_scan_archives_lines_and_headers(spark):
    got = A.scan_build_archives(landed_archives(spark)).filter("build in (141, 142, 144)").orderBy("build", "seq").collect()
    assert [(r.build, r.seq, r.line) for r in got] == [
        (141, 1, "141,6,NA,3,tfsec,0,NA"),
        (141, 2, "141,8,NA,1,terraform fmt,0,NA"),
        (142, 1, "142,6,NA,3,tfsec,8"),
    ]
    assert got[2].header == V2


def test_build_records_take_first_clean_match(spark):
    got = A.build_dimension(landed_records(spark)).filter("build = 140").first()
    assert (got.result, got.revision, got.build_start, got.build_duration) == ("SUCCESS", "0123456", 20231028165553, "00:00:02")


def test_build_records_first_match_wins(spark):
    body = "<a><result>ABORTED</result></a><result>SUCCESS</result><sha1>ABC123</sha1><startTime></startTime>"
    df = spark.createDataFrame([(f"{ROOT}/9/build.xml", body, LANDED)], S.LANDED_FILE)
    got = A.scan_build_records(df).first()
    assert (got.build, got.result, got.sha1, got.start_ms, got.duration_ms) == (9, "ABORTED", None, None, None)


def test_select_builds_bounds(spark):
    folders = A.build_folders(landed_archives(spark), landed_records(spark))
    assert sorted(r.build for r in select_builds(folders, 140, 142).collect()) == [140, 141, 142]
    for lo, hi in [(142, 140), ("x", 142), (139, 142), (140, None)]:
        with pytest.raises(ValueError):
            select_builds(folders, lo, hi)


def test_filter_build_range_excludes_lower_bound(spark):
    log = log_frame(spark, [{"build": b} for b in (140, 141, 142, 143)])
    assert sorted(r.build for r in filter_build_range(log, 140, 142).collect()) == [141, 142]
    with pytest.raises(ValueError):
        filter_build_range(log)


def test_entry_count_gate_counts_before_cleaning(spark):
    files = A.measurement_files(landed_archives(spark))
    assert [r.build for r in entry_count_gate(files, 3).collect()] == [140]
    assert sorted(r.build for r in files.filter("entries = 0").collect()) == [144]


def test_schema_versions_keep_known_and_number_new(spark):
    headers = spark.createDataFrame(
        [(5, V3), (3, V3.replace("USD", "$")), (9, V3.replace("seconds", "secs")), (8, "a,b"), (4, "a,b")],
        "build bigint, header string",
    )
    got = {r.header: (r.version, r.first_build, r.is_new) for r in schema_versions(headers, base_registry(spark)).collect()}
    assert got[S.V3_HEADER] == (3, 3, False)
    assert got["a,b" + S.METADATA_HEADER_SUFFIX] == (4, 4, True)
    assert got[V3.replace("seconds", "secs") + S.METADATA_HEADER_SUFFIX] == (5, 9, True)
