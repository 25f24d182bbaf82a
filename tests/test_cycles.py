import pytest

from runcost.operators.cycles import append_cycle_totals, collapse_cycles, priced_cycles
from runcost.sources.log import scan_log
from tests.helpers import cycle_rows, log_frame, rate_card

# (rows in order, expected summaries as (case, category, runtime), rows passed through)
CASES = [
    ("A:100 9/3:4 4/1:3 7/2:5 D:50", [(479, -1, 162.0)], 0),
    ("A:100 4/1:3 3/1:2 D:50", [(34, 1, 155.0)], 0),
    ("A:10 4/1:1 D:5 A:20 7/2:2 D:6", [(4, 1, 16.0), (7, 2, 28.0)], 0),
    ("A:10 4/1:1", [], 2),
    ("A:10 4/1:1 A:20 7/2:2 D:6", [(7, 2, 28.0)], 2),
    ("D:5 A:10 4/1:1 D:5 D:7", [(4, 1, 16.0)], 2),
    ("A:10 11/5:1 4/1:1 7/2:1 D:5", [(4711, -1, 18.0)], 0),
    ("A:10 D:5", [(-1, -1, 15.0)], 0),
]


@pytest.mark.parametrize("chunk_rows", [1, 2, 1000])
@pytest.mark.parametrize("spec,expected,passed", CASES)
def test_cycle_edge_cases(spark, spec, expected, passed, chunk_rows):
    log = log_frame(spark, cycle_rows(7, spec))
    tagged = scan_log(log, chunk_rows=chunk_rows, cycles=True)
    got = sorted(
        (r.test_case, r.defect_category, r.runtime_s)
        for r in priced_cycles(tagged, rate_card(spark)).collect()
    )
    assert got == sorted(expected)
    folded = collapse_cycles(tagged, rate_card(spark))
    assert folded.filter("not is_cycle").count() == passed
    appended = append_cycle_totals(tagged, rate_card(spark))
    assert appended.count() == len(spec.split()) + len(expected)


def test_cycles_never_span_builds(spark):
    rows = cycle_rows(1, "A:10 4/1:1") + cycle_rows(2, "7/2:1 D:5", start_line=3)
    tagged = scan_log(log_frame(spark, rows), chunk_rows=1, cycles=True)
    assert priced_cycles(tagged, rate_card(spark)).count() == 0


def test_summary_cost_is_priced_afresh(spark):
    tagged = scan_log(log_frame(spark, cycle_rows(3, "A:1000 4/1:300 D:500")), cycles=True)
    (row,) = priced_cycles(tagged, rate_card(spark)).collect()
    assert row.runtime_s == 1800.0
    assert row.cost_usd == pytest.approx(0.118, abs=0)


def test_null_runtime_makes_total_and_cost_null(spark):
    rows = cycle_rows(4, "A:10 4/1:1 D:5")
    rows[1]["runtime_s"] = None
    (row,) = priced_cycles(scan_log(log_frame(spark, rows), cycles=True), rate_card(spark)).collect()
    assert row.runtime_s is None and row.cost_usd is None and row.test_case == 4


def test_concatenated_id_beyond_64_bits_is_null(spark):
    spec = "A:1 " + " ".join(f"{c}/1:1" for c in [1234567890, 1234567890]) + " D:1"
    (row,) = priced_cycles(scan_log(log_frame(spark, cycle_rows(8, spec)), cycles=True), rate_card(spark)).collect()
    assert list(row.test_cases) == [1234567890, 1234567890] and row.test_case is None


def test_build_appended_twice_runs_on(spark):
    first = cycle_rows(9, "A:10 4/1:1 D:5", start_line=1)
    again = cycle_rows(9, "A:10 4/1:1 D:5", start_line=500)
    scanned = scan_log(log_frame(spark, first + again), chunk_rows=2, cycles=True)
    got = sorted((r.line_no, r.seq, r.cycle_no) for r in scanned.collect())
    assert got == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (500, 4, 2), (501, 5, 2), (502, 6, 2)]
    assert priced_cycles(scanned, rate_card(spark)).count() == 2
