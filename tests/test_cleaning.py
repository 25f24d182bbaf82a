"""Cleaning rules for archived measurement lines."""

from runcost.operators.cleaning import (
    drop_foreign_rows,
    drop_zero_runtime,
    rejected_archive_lines,
    remap_test_cases,
    validate_archive_lines,
)


def lines(spark, rows):
    return spark.createDataFrame(rows, "build bigint, seq int, line string")


def test_foreign_lines(spark):
    df = lines(spark, [(12, 1, "12,1,1,4,pytest,5,NA"), (12, 2, "120,1,1,4,pytest,5,NA"), (12, 3, " 12,1"), (12, 4, ""), (12, 5, "13,1")])
    assert [r.seq for r in drop_foreign_rows(df).collect()] == [1]


def test_renumbering(spark):
    df = lines(
        spark,
        [
            (5, 1, "5,2,1,4,terraform test,3,NA"),
            (5, 2, "5,2,1,4,pytest,3,NA"),
            (5, 3, "5,1,2,5,anything,3,0.1,extra"),
            (5, 4, "5,1,2"),
            (5, 5, "5,6,1,4,pytest"),
        ],
    )
    got = {r.seq: r.line for r in remap_test_cases(df).collect()}
    assert got == {
        1: "5,2,5,4,terraform test,3,NA",
        2: "5,2,1,4,pytest,3,NA",
        3: "5,1,4,5,anything,3,0.1,extra",
        4: "5,1,2",
        5: "5,6,13,4,pytest",
    }
    twice = {r.seq: r.line for r in remap_test_cases(remap_test_cases(df)).collect()}
    assert twice == got


def test_zero_runtime(spark):
    df = lines(
        spark,
        [
            (1, 1, "1,6,NA,3,tfsec,0,NA"),
            (1, 2, "1,6,NA,3,tfsec,0.0,NA"),
            (1, 3, "1,6,NA,3,tfsec,NA,NA"),
            (1, 4, "1,8,NA,1,terraform fmt,0,NA"),
            (1, 5, "1,6,NA,3,tfsec,00"),
            (1, 6, "1,6,NA,3,tfsec"),
        ],
    )
    assert sorted(r.seq for r in drop_zero_runtime(df).collect()) == [2, 3, 4, 5, 6]


def test_validate_and_reject_partition_the_input(spark):
    df = lines(
        spark,
        [
            (12, 1, "12,2,1,5,terraform test,4,NA"),
            (12, 2, "120,2,1,5,terraform test,4,NA"),
            (12, 3, "12,6,NA,3,tfsec,0,NA"),
            (12, 4, "12,6,NA,3,tfsec,0,NA"),
            (12, 5, "12,8,NA,1,terraform fmt,0,NA,extra"),
        ],
    )
    kept = {r.seq: r.line for r in validate_archive_lines(df).collect()}
    rejected = {r.seq: r.reason for r in rejected_archive_lines(df).collect()}
    assert kept == {1: "12,2,7,5,terraform test,4,NA", 5: "12,8,NA,1,terraform fmt,0,NA,extra"}
    assert rejected == {2: "foreign", 3: "zero_runtime", 4: "zero_runtime"}
    again = {r.seq: r.line for r in validate_archive_lines(validate_archive_lines(df)).collect()}
    assert again == kept
