"""The command-line runner finds the jobs and writes a result."""

from procurelens.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = available_jobs()
    assert {"monthly_on_time_rate", "supplier_features", "end_to_end_run"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_into_parquet(spark, data_root, scratch_dir):
    main(["monthly_fill_rate", f"{data_root}/sf0.001", "--out", f"{scratch_dir}/fill"])
    written = spark.read.parquet(f"{scratch_dir}/fill")
    assert written.columns == ["supplier_id", "supplier_name", "year_month", "fill_rate"]
    assert written.count() > 0
