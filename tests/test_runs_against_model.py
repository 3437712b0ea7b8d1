"""A scheduled run and release diffs against the sequential model on the sample tables."""

from __future__ import annotations

from collections import Counter

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import ingest, merges, records, replays


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_one_run_logs_like_the_model(spark, folder):
    datasets, events, log = _read(folder, "datasets"), _read(folder, "file_events"), _read(folder, "load_log")
    files_by = model.files_by_source(_read(folder, "snapshot_lines"), datasets)
    expected = model.one_run(datasets, events, log, files_by)
    got = ingest.ingest_snapshot_run(spark, folder).orderBy("log_key").collect()
    base = max(r["log_key"] for r in log)
    assert [r.log_key for r in got] == list(range(base + 1, base + 1 + len(got)))
    assert [(r.extract_id, r.step_name, r.source_id, r.source_file, r.target_table, r.status) for r in got] == expected
    assert all((r.error_message is not None) == (r.status == "FAILED") for r in got)


@pytest.fixture(scope="module")
def incidence_files(small_folder):
    datasets = _read(small_folder, "datasets")
    files_by = model.files_by_source(_read(small_folder, "snapshot_lines"), datasets)
    return {d["source_id"]: files_by.get(d["source_id"], {}) for d in datasets if d["shape"] == "incidence"}


@pytest.fixture(scope="module")
def small_folder(data_root):
    return f"{data_root}/sf0.001"


def test_reports_of_merged_and_skipped_files(spark, small_folder, incidence_files):
    outcome = {}
    for sid, files in incidence_files.items():
        for name, rows in files.items():
            if not model.strict_ok(rows, "incidence"):
                outcome[sid, name] = "rejected"
                continue
            _, n, dup = model.route_rows(rows, "incidence")
            outcome[sid, name] = "duplicate_key" if dup else "merged" if n else "empty"
    skipped = {(r.source_id, r.file_name): r.status for r in replays.rebuild_skipped_files(spark, small_folder).collect()}
    assert skipped == {k: v for k, v in outcome.items() if v in ("rejected", "duplicate_key")}
    status = {"merged": "SUCCESS", "empty": "SKIPPED"}
    oldest = {(sid, min(files)) for sid, files in incidence_files.items() if files}
    report = {(r.source_id, r.file_name): r.status for r in merges.merge_report(spark, small_folder).collect()}
    assert report == {k: status.get(outcome[k], "FAILED") for k in oldest}


def test_positional_records_and_their_stamp(spark, small_folder, incidence_files):
    expected = Counter(
        (name, line_no, *fields)
        for files in incidence_files.values() for name, rows in files.items()
        for line_no, fields in rows if line_no > 1 and len(fields) == 5
    )
    assert Counter(tuple(r) for r in records.project_positional(spark, small_folder).collect()) == expected
    stamped = Counter(tuple(r) for r in records.stamp_lineage(spark, small_folder, 7).collect())
    assert stamped == Counter({(*k, 7): n for k, n in expected.items()})
