"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from caseflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "covid_overview" in listed and "death_risk_model" in listed
    assert set(listed) == set(available_jobs())
    assert "cases_table" not in listed and "run_overview_job" not in listed


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "total")
    assert main(["total_cases", sf0001, out]) == 0
    assert spark.read.parquet(out).first().n_cases == spark.read.parquet(f"{sf0001}/case_reports.parquet").count()
