"""Run one batch job from the command line.

    python -m tracewise JOB --tables DIR [--as-of "2026-06-01 00:00:00"]
                            [--out PATH] [--show N] [--master local[8]]

Without ``--out`` the first ``--show`` rows are printed; with it the result
is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tracewise.plans import admin, detection, evaluation, ingestion, outlook, quota, reporting, spend
from tracewise.session import build_session

JOBS = {
    "usage_totals": spend.usage_totals,
    "cost_by_model": spend.cost_by_model,
    "cost_by_department": spend.cost_by_department,
    "cost_by_use_case": spend.cost_by_use_case,
    "cost_by_day": spend.cost_by_day,
    "daily_rollup": spend.daily_rollup,
    "anomaly_counts": spend.anomaly_counts,
    "latency_quantiles_by_model": spend.latency_quantiles_by_model,
    "active_users_by_department": spend.active_users_by_department,
    "latency_baseline": detection.latency_baseline,
    "latency_spikes": detection.latency_spikes,
    "hallucination_clusters": detection.hallucination_clusters,
    "error_bursts": detection.error_bursts,
    "detect_anomalies": detection.detect_anomalies,
    "anomaly_kind_counts": detection.anomaly_kind_counts,
    "anomaly_backfill": detection.anomaly_backfill,
    "group_outliers": detection.group_outliers,
    "hallucination_flags": detection.hallucination_flags,
    "refusal_storms": detection.refusal_storms,
    "recent_anomalies": detection.recent_anomalies,
    "kpi_report": reporting.kpi_report,
    "model_spend_report": reporting.model_spend_report,
    "department_spend_report": reporting.department_spend_report,
    "use_case_spend_report": reporting.use_case_spend_report,
    "daily_spend_report": reporting.daily_spend_report,
    "weekly_report_data": reporting.weekly_report_data,
    "weekly_report": reporting.weekly_report,
    "ingest_trace_feed": ingestion.ingest_trace_feed,
    "quarantine_trace_feed": ingestion.quarantine_trace_feed,
    "bulk_load_traces": ingestion.bulk_load_traces,
    "upsert_departments": admin.upsert_departments,
    "upsert_use_cases": admin.upsert_use_cases,
    "delete_departments_cascade": admin.delete_departments_cascade,
    "audit_constraints": admin.audit_constraints,
    "retention_purge": admin.retention_purge,
    "register_eval_runs": evaluation.register_eval_runs,
    "expand_eval_tasks": evaluation.expand_eval_tasks,
    "generate_completions": evaluation.generate_completions,
    "judge_completions": evaluation.judge_completions,
    "extract_completion_usage": evaluation.extract_completion_usage,
    "score_verdicts": evaluation.score_verdicts,
    "persist_eval_results": evaluation.persist_eval_results,
    "run_model_evaluation": evaluation.run_model_evaluation,
    "eval_run_status": evaluation.eval_run_status,
    "eval_failures": evaluation.eval_failures,
    "eval_leaderboard": evaluation.eval_leaderboard,
    "recent_eval_runs": evaluation.recent_eval_runs,
    "eval_run": evaluation.eval_run,
    "quota_admission": quota.quota_admission,
    "store_day_sums": spend.store_day_sums,
    "spend_change_drivers": outlook.spend_change_drivers,
    "spend_forecast": outlook.spend_forecast,
    "response_cache_savings": outlook.response_cache_savings,
    "score_quality_signals": outlook.score_quality_signals,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--as-of", dest="as_of", help="report instant, UTC")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--client", help="class that calls the models, as package.module:Class")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", dest="partitions", type=int)
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.partitions)
    job = JOBS[args.job]
    kwargs = {}
    if "client_factory" in inspect.signature(job).parameters:
        if not args.client:
            parser.error(f"{args.job} calls models: name a client class with --client")
        module, _, name = args.client.partition(":")
        kwargs["client_factory"] = getattr(importlib.import_module(module), name)
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
