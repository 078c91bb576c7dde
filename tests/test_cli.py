"""The command line lists the jobs and runs one."""

from __future__ import annotations

from farebox.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    main(["list"])
    out = capsys.readouterr().out
    for name in ("warehouse_refresh", "revenue_summary", "streaming_clean_trips", "zone_flow_rank"):
        assert name in out
    assert "load_clean_trips" in available_jobs()


def test_run_prints_the_result(spark, small_dir, capsys):
    main(["run", "cleaning_funnel", small_dir, "--show", "5"])
    out = capsys.readouterr().out
    assert "duplicates" in out and "rows_left" in out
