"""The command line: listing jobs and running one into a Parquet folder."""

import pytest

from runcost.__main__ import available_jobs, main
from runcost.plans import jobs as J


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs())
    assert {"report_stage_runtime", "report_stage_trend", "collect_builds", "incremental_ingest"} <= set(listed)


def test_run_writes_the_job_result(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch}/stage_runtime"
    assert main(["report_stage_runtime", data_dir, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in J.report_stage_runtime(spark, data_dir).collect())
    assert written == expected and written


def test_collecting_twice_into_one_warehouse_adds_nothing(spark, data_root, scratch):
    run = lambda out: main(["collect_builds", f"{data_root}/sf0.001", "--warehouse", f"{scratch}/warehouse", "--out", out])
    assert run(f"{scratch}/first") == 0 and run(f"{scratch}/second") == 0
    assert not spark.read.parquet(f"{scratch}/first").isEmpty() and spark.read.parquet(f"{scratch}/second").isEmpty()


def test_an_option_that_the_job_lacks_is_refused(data_root):
    with pytest.raises(SystemExit):
        main(["report_stage_runtime", f"{data_root}/sf0.001", "--hi", "300"])
