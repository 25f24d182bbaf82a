"""Values at the edges: separators inside lines, and summaries whose joined id has overflowed."""

from pyspark.sql import functions as F

from runcost.functions.lines import with_case_renumbered
from runcost.operators.cohorts import dynamic_costs


def test_renumbering_keeps_the_rest_of_the_line(spark):
    # The line is made up: it holds separators that end a line in some regular expressions.
    rest = "2,5,any thing\u0085,3,0.1\n"
    lines = spark.createDataFrame([(f"5,1,{rest}",)], "line string")
    assert lines.select(with_case_renumbered(F.col("line"), F.lit("4"))).first()[0] == f"5,1,4,{rest.split(',', 1)[1]}"


def test_costs_keep_summaries_with_a_null_id(spark):
    rows = spark.createDataFrame([(5, 3), (5, -1), (6, None), (2, 3)], "test_approach int, test_case long")
    assert sorted(dynamic_costs(rows).collect(), key=str) == [(5, 3), (6, None)]
