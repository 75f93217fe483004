"""The overview, dates, recovered-patients and deceased-patients jobs run end to end."""

from __future__ import annotations

from caseflow import jobs


def test_overview_job_writes_every_output(spark, sf0001, tmp_path):
    paths = jobs.run_overview_job(spark, sf0001, str(tmp_path))
    assert set(paths) == {"overview", "preview", "columns", "gender_labels", "top_departments"}
    preview = spark.read.parquet(paths["preview"]).collect()
    assert len(preview) == 20
    assert [r.case_id for r in preview] == sorted(r.case_id for r in preview)
    total = spark.read.parquet(paths["overview"]).where("section = 'total'").first().n_cases
    assert total == jobs.cases_table(spark, sf0001).count()
    assert spark.read.parquet(paths["top_departments"]).count() <= 20
    assert spark.read.parquet(paths["columns"]).count() == 14


def test_outcome_jobs_write_counts_that_match_rows(spark, sf0001, tmp_path):
    recovered = jobs.run_recovered_patients_job(spark, sf0001, str(tmp_path / "recovered"))
    n = spark.read.parquet(recovered["recovered_count"]).first().n_cases
    assert spark.read.parquet(recovered["recovery_days"]).count() == n
    by_sex = spark.read.parquet(recovered["cases_by_sex"]).groupBy().sum("n_cases").first()[0]
    assert by_sex == jobs.cases_table(spark, sf0001).count()
    deceased = jobs.run_deceased_patients_job(spark, sf0001, str(tmp_path / "deceased"))
    n = spark.read.parquet(deceased["deceased_count"]).first().n_cases
    assert spark.read.parquet(deceased["days_to_death"]).count() == n


def test_dates_job_writes_every_output(spark, sf0001, tmp_path):
    paths = jobs.run_dates_job(spark, sf0001, str(tmp_path))
    lines = jobs.cases_table(spark, sf0001).count()
    for name, path in paths.items():
        assert spark.read.parquet(path).count() == lines, name
