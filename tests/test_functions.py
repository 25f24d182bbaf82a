"""Column functions: labels, pricing, build-record conversions, fixed decimals, line rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from runcost.functions.labels import case_id_text, case_label, phase_label, short_case_label, stage_label
from runcost.functions.pricing import billing_modes, price_expr
from runcost.functions.text import fixed_decimals
from tests.helpers import rate_card


def test_case_labels(spark):
    df = spark.createDataFrame([(12, 4), (123, 4), (-1, 4), (7, None)], "test_case bigint, test_approach int")
    got = [
        (r.label, r.short)
        for r in df.select(
            case_label(case_id_text(F.col("test_case")), F.col("test_approach")).alias("label"),
            short_case_label(case_id_text(F.col("test_case"))).alias("short"),
        ).collect()
    ]
    assert got == [("TC12 (TA4)", "TC12"), ("TC1,2,3 (TA4)", "TC1,2,3"), ("TC-1 (TA4)", "TC-1"), (None, "TC7")]


def test_cycle_label_uses_members(spark):
    df = spark.createDataFrame(
        [(479, [4, 7, 9], True), (-1, [], True), (479, None, False)],
        "test_case bigint, test_cases array<bigint>, is_cycle boolean",
    )
    text = case_id_text(F.col("test_case"), F.col("test_cases"), F.col("is_cycle"))
    assert [r[0] for r in df.select(text).collect()] == ["4,7,9", "-1", "4,7,9"]


def test_phase_and_stage_labels(spark):
    df = spark.createDataFrame(
        [("terraform apply", 5), ("terraform destroy", 5), ("tfsec", 3), ("terraform test ", 4)],
        "tool string, approach int",
    )
    got = df.select(phase_label(F.col("tool")), stage_label(F.col("tool"), F.col("approach"))).collect()
    assert [tuple(r) for r in got] == [
        ("deploy", "terraform apply (TA5)"),
        ("destroy", "terraform destroy (TA5)"),
        (None, "tfsec (TA3)"),
        (None, "terraform test  (TA4)"),
    ]


def test_price_examples(spark):
    modes = billing_modes(rate_card(spark))
    df = spark.createDataFrame([(1800.0,), (4.0,), (4.9,), (None,), (float("nan"),)], "runtime_s double")
    got = [r[0] for r in df.select(price_expr(F.col("runtime_s"), modes)).collect()]
    assert got == [0.118, 0.05611, 0.05611, None, None]


def test_price_split_and_modes_merge(spark):
    card = spark.createDataFrame(
        [("a", Decimal("0.100000"), 1, 0), ("b", Decimal("0.100000"), 1, 0)],
        "resource string, hourly_usd decimal(12,6), increment_s int, min_billed_s int",
    )
    modes = billing_modes(card)
    assert modes == [(1, 0, 200000)]
    df = spark.createDataFrame([(3600.0,)], "runtime_s double")
    assert df.select(price_expr(F.col("runtime_s"), modes, split_by=4)).first()[0] == 0.05


def test_price_with_many_billing_modes(spark):
    card = spark.createDataFrame(
        [(f"r{i}", Decimal("0.360000"), 1, i) for i in range(300)],
        "resource string, hourly_usd decimal(12,6), increment_s int, min_billed_s int",
    )
    df = spark.createDataFrame([(100.0,)], "runtime_s double")
    billed = sum(max(i, 100) for i in range(300))
    assert df.select(price_expr(F.col("runtime_s"), billing_modes(card))).first()[0] == pytest.approx(billed * 0.36 / 3600)


def test_price_rejects_bad_split(spark):
    with pytest.raises(ValueError):
        price_expr(F.col("x"), [], split_by=0)


def test_fixed_decimals(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5,), (-3.14159,), (None,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(fixed_decimals(F.col("x"), 2)).collect()]
    assert got == ["0.12", "2.67", "1234.50", "-3.14", None, "1234567.89"]
