"""Changes of level against a plain Python version on small series."""

import math
import random
from statistics import median

from runcost.operators import shifts
from runcost.plans.jobs import find_runtime_shifts


def _segments(values, alpha=0.05):
    n = len(values)
    ranks = [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]
    lead = [abs(2 * sum(ranks[:k]) - k * (n + 1)) for k in range(1, n)]
    if not lead or 2 * math.exp(-6 * max(lead) ** 2 / (n**3 + n**2)) >= alpha:
        return [values]
    k = lead.index(max(lead)) + 1
    return _segments(values[:k], alpha) + _segments(values[k:], alpha)


def test_segments_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(shifts, "CHUNK_ROWS", 16)
    rng, series = random.Random(1), {"one": [3.0], "flat": [2.0] * 40, "zero": [0.0] * 20 + [1.5] * 20}
    for name, levels in {"steps": (10, 20, 10, 11), "ties": (1, 2, 3), "noise": (5,)}.items():
        series[name] = [float(round(level + rng.random() * 2, 3 if name != "ties" else 0)) for level in levels for _ in range(30)]
    rows = [(name, 7 * i - 50, v) for name, values in series.items() for i, v in enumerate(values)]
    rng.shuffle(rows)
    found = shifts.level_segments(spark.createDataFrame(rows, "name string, at long, v double"), ["name"], "at", "v").collect()
    expected = []
    for name, values in series.items():
        start, before = 0, None
        for number, part in enumerate(_segments(values), 1):
            middle = median(part)
            expected.append((name, number, 7 * start - 50, 7 * (start + len(part) - 1) - 50, len(part), middle, middle / before if before else None))
            start, before = start + len(part), middle
    rounded = lambda row: tuple(round(x, 9) if isinstance(x, float) else x for x in row)
    assert sorted(map(rounded, found)) == sorted(map(rounded, expected))
    assert len([r for r in found if r.name == "steps"]) >= 3


def test_every_build_of_a_stage_lies_in_one_segment(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = find_runtime_shifts(spark, f"{data_root}/{folder}").collect()
        stages = {}
        for r in sorted(rows, key=lambda r: (r.test_approach, r.test_tool, r.segment)):
            stages.setdefault((r.test_approach, r.test_tool), []).append(r)
        assert stages
        for parts in stages.values():
            assert [p.segment for p in parts] == list(range(1, len(parts) + 1))
            assert all(a.last_build < b.first_build for a, b in zip(parts, parts[1:]))
