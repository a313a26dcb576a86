"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from tracewise.__main__ import JOBS, main


def test_cli_writes_a_job_result(spark, tables, tmp_path):
    out = str(tmp_path / "by_model")
    main(["cost_by_model", "--tables", tables, "--as-of", "2026-06-01 00:00:00", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["model", "calls", "cost", "avg_latency"]
    assert written.count() > 0


def test_cli_lists_every_batch_job():
    assert {"usage_totals", "detect_anomalies", "quota_admission", "run_model_evaluation"} <= set(JOBS)
