"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from shoplens.__main__ import find_job, job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "purchase_funnel" in listed and "build_all_features" in listed
    assert listed == job_names()


def test_finds_jobs_by_name():
    assert find_job("top_brands").__name__ == "top_brands"


def test_runs_a_job(spark, sf0001, scratch):
    out = f"{scratch}/funnel"
    assert main(["purchase_funnel", sf0001, "--output", out]) == 0
    assert sorted(r.stage for r in spark.read.parquet(out).collect()) == ["Cart", "Purchase", "View"]
