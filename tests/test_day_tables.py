"""Tables that change in one step, purges by day, and windows answered from day sums."""

from __future__ import annotations

import os

import pytest

from tests.helpers import rows_of
from tracewise.plans import admin, ingestion, spend
from tracewise.sources import versions
from tracewise.sources.tables import read_table


@pytest.fixture(scope="module")
def loaded(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loaded") / "traces")
    ingestion.load_traces(read_table(spark, tables, "traces"), path)
    return path


def files_of(spark, path):
    """Name, size and time of every file of the newest version, by day."""
    return {(folder.day, name): os.stat(f"{path}/data/{folder.folder}/{name}")[6:9:2]
            for folder in versions.day_folders(spark, path)[1]
            for name in os.listdir(f"{path}/data/{folder.folder}") if name.endswith(".parquet")}


def test_a_load_that_dies_leaves_the_table_as_it_was(spark, tables, tmp_path, monkeypatch):
    path = str(tmp_path / "traces")
    calls = read_table(spark, tables, "traces")
    ingestion.load_traces(calls.where("id % 3 = 0"), path)
    before = versions.read_version(spark, path, ingestion.LOADED_SCHEMA).count()

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as killed:
        killed.setattr(versions, "publish", die)
        with pytest.raises(KeyboardInterrupt):
            ingestion.load_traces(calls, path)
    assert versions.read_version(spark, path, ingestion.LOADED_SCHEMA).count() == before > 0
    ingestion.load_traces(calls, path)
    now = versions.read_version(spark, path, ingestion.LOADED_SCHEMA)
    assert now.count() == now.select("id").distinct().count() == calls.select("id").distinct().count()
    assert versions.read_version(spark, path, ingestion.LOADED_SCHEMA, 1).count() == before


def test_an_overtaken_change_fails(spark, loaded):
    version, folders = versions.day_folders(spark, loaded)
    versions.publish(spark, loaded, version, folders)
    with pytest.raises(RuntimeError):
        versions.publish(spark, loaded, version, folders[:1])
    assert versions.day_folders(spark, loaded) == (version + 1, folders)


def test_a_purge_keeps_the_files_of_later_days(spark, tables, loaded):
    findings = read_table(spark, tables, "anomalies")
    for cutoff, rewritten in (("2026-05-18 00:00:00", 0), ("2026-05-20 13:00:00", 1), ("2026-05-20 13:00:00", 1)):
        before = files_of(spark, loaded)
        counts = admin.purge_loaded_traces(spark, loaded, findings, cutoff)
        after = files_of(spark, loaded)
        assert len({day for day, _ in set(after) - set(before)}) == rewritten
        assert all(after[key] == before[key] for key in set(after) & set(before))
        left = versions.read_version(spark, loaded, ingestion.LOADED_SCHEMA)
        assert left.where(f"ts < '{cutoff}'").count() == 0
        assert counts.where("table_name = 'traces'").first()["kept"] == left.count()
    assert counts.where("table_name = 'traces'").first()["deleted"] == 0


def test_a_purge_counts_as_the_one_that_rewrites_everything(spark, tables, tmp_path):
    path = str(tmp_path / "traces")
    ingestion.load_traces(read_table(spark, tables, "traces"), path)
    got = admin.purge_loaded_traces(spark, path, read_table(spark, tables, "anomalies"), "2026-05-25 06:30:00")
    assert rows_of(got.toPandas()) == rows_of(
        admin.retention_purge(spark, tables, "2026-05-25 06:30:00").toPandas())


@pytest.fixture(scope="module")
def sums(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sums") / "day_sums")
    spend.store_day_sums(spark, tables, path)
    return path


@pytest.mark.parametrize("as_of,days", [("2026-06-01 00:00:00", 7), ("2026-05-27 15:30:00", 2.25),
                                        ("2026-07-01 00:00:00", 3)])
def test_day_sums_answer_as_all_calls_do(spark, tables, sums, as_of, days):
    for job in (spend.usage_totals, spend.cost_by_model, spend.cost_by_department, spend.cost_by_use_case,
                spend.cost_by_day):
        got, want = job(spark, tables, as_of, days, sums_path=sums), job(spark, tables, as_of, days)
        assert got.dtypes == want.dtypes
        assert rows_of(got.toPandas()) == rows_of(want.toPandas()), job.__name__


def test_windows_read_the_calls_of_one_day(spark, tables, sums):
    plan = spend.cost_by_model(spark, tables, sums_path=sums)._jdf.queryExecution().executedPlan().toString()
    calls = next(line for line in plan.splitlines() if "FileScan" in line and "/traces.parquet" in line)
    assert "GreaterThan(ts,2026-05-25" in calls and "LessThan(ts,2026-05-26" in calls
