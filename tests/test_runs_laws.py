"""Catch-up against the model, the crash-resume law, and revision summaries against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _history_rows(rows):
    return Counter((r.source_id, r.year, r.diagnosis_icd10, r.sex, r.age_group, r.incidence_count, r.valid_from,
                    r.valid_to, r.is_current, r.record_hash) for r in rows)


def test_backlog_catchup_matches_model(spark, folder):
    datasets, events, log = _read(folder, "datasets"), _read(folder, "file_events"), _read(folder, "load_log")
    history = _read(folder, "incidence_history")
    files_by = model.files_by_source(_read(folder, "snapshot_lines"), datasets)
    pend = model.pending_files(events, log)
    expected = Counter()
    for d in datasets:
        sid = d["source_id"]
        if d["staging_table"] is None or d["shape"] != "incidence":
            continue
        names = sorted(n for (s, n) in pend if s == sid)
        if not names:
            continue
        h = [{"key": (r["diagnosis_icd10"], r["sex"], r["age_group"], r["year"]), "measure": r["incidence_count"],
              "valid_from": r["valid_from"], "valid_to": r["valid_to"], "is_current": r["is_current"],
              "record_hash": r["record_hash"], "extract_id": r["extract_id"], "loaded_ts": r["loaded_ts"]}
             for r in history if r["source_id"] == sid]
        for name in names:
            recs = files_by.get(sid, {}).get(name, [])
            if not recs or not model.strict_ok(recs, "incidence"):
                break
            clean, n_route, dup = model.route_rows(recs, "incidence")
            if dup:
                break
            if n_route:
                model.merge(h, clean, model.name_time(name), 0)
        for v in h:
            k = v["key"]
            expected[(sid, k[3], k[0], k[1], k[2], v["measure"], v["valid_from"], v["valid_to"], v["is_current"],
                      v["record_hash"])] += 1
    assert _history_rows(ingest.backlog_catchup(spark, folder).collect()) == expected


def test_resume_after_crash_equals_one_run(spark, folder):
    from tidemark.plans.common import DEFAULT_RUN_TS
    from tidemark.sources.batches import LoaderTables
    import datetime as dt

    resumed = ingest.resume_after_crash(spark, folder)
    whole = ingest.run_once(LoaderTables(spark, folder), DEFAULT_RUN_TS + dt.timedelta(hours=1)).history("incidence")
    assert _history_rows(resumed.collect()) == _history_rows(whole.collect())


def test_a_history_table_without_a_merge_fails(spark, folder):
    """A run logs FAILED, not SUCCESS, for a target that it has no merge for (names made up here)."""
    import datetime as dt

    from tidemark.plans.ingest import run_once
    from tidemark.sources.batches import LoaderTables

    t = LoaderTables(spark, folder)
    renamed = t.datasets.withColumn("history_targets", F.transform("history_targets", lambda x: F.concat(x, F.lit("_OLD"))))
    t._made[("table", "datasets")] = renamed
    audit = run_once(t, dt.datetime(2027, 1, 1)).audit.where("step_name = 'staging_to_ods' AND target_table IS NOT NULL")
    assert {r["status"] for r in audit.select("status").distinct().collect()} <= {"FAILED", "SKIPPED"}


def test_runs_under_one_root_continue_each_other(spark, small, tmp_path):
    import datetime as dt

    from tidemark.plans.ingest import ingest_snapshot_run, run_once
    from tidemark.sources.batches import LoaderTables
    from tidemark.spec import INCIDENCE_TARGET

    root = str(tmp_path)
    at = [dt.datetime(2027, 1, day) for day in (1, 2, 3)]
    first = ingest_snapshot_run(spark, small, at[0], root).collect()
    after_first = LoaderTables(spark, small, root)
    before = after_first.history(INCIDENCE_TARGET).count()
    run_once(after_first, at[1], stop_after_staging=True)  # stands for a run that was killed
    assert LoaderTables(spark, small, root).history(INCIDENCE_TARGET).count() == before
    second = ingest_snapshot_run(spark, small, at[2], root).collect()

    assert {r.extract_id for r in second} == {first[0].extract_id + 2}
    assert min(r.log_key for r in second) == max(r.log_key for r in first) + 1
    loaded = {r.source_id: r.source_file for r in first if r.step_name == "raw_to_staging" and r.status == "SUCCESS"}
    again = {r.source_id: r.source_file for r in second if r.step_name == "raw_to_staging"}
    assert loaded and all(again[s] is None or again[s] > name for s, name in loaded.items() if s in again)

    one = sorted(loaded)[0]
    assert {r.source_id for r in ingest_snapshot_run(spark, small, only=[one]).collect()} == {one}


def test_a_run_writes_only_rows_of_the_sources_it_merges(spark, small, tmp_path):
    """A run of one source, against a run of all: equal for that source, and no other row is written."""
    import datetime as dt

    import pytest

    from tidemark.sources.batches import LoaderTables
    from tidemark.spec import INCIDENCE_TARGET

    root, at = str(tmp_path), dt.datetime(2027, 1, 1)
    with pytest.raises(ValueError, match="nobody"):
        ingest.ingest_snapshot_run(spark, small, at, root, ["nobody"])
    whole = ingest.run_once(LoaderTables(spark, small), at)
    merged = {r.source_id for r in whole.audit.collect() if r.status == "SUCCESS" and r.target_table.endswith("_HISTORY_INCIDENCE")}
    one = min(merged)
    stored = LoaderTables(spark, small, root).history(INCIDENCE_TARGET).collect()
    ingest.ingest_snapshot_run(spark, small, at, root, [one, one])
    written = spark.read.parquet(f"{root}/history-incidence").filter("batch > 0").collect()
    assert {r.source_id for r in written} == {one}
    assert all(r.is_current or r.valid_to == at for r in written)
    after = _history_rows(LoaderTables(spark, small, root).history(INCIDENCE_TARGET).collect())
    expected = whole.history("incidence").filter(F.col("source_id") == one).collect() + [r for r in stored if r.source_id != one]
    assert after == _history_rows(expected)


def test_consecutive_runs(spark, folder):
    rows = sorted(ingest.consecutive_runs(spark, folder).collect(), key=lambda r: r.log_key)
    runs = defaultdict(list)
    for r in rows:
        runs[r.extract_id].append(r)
    assert [r.log_key for r in rows] == list(range(rows[0].log_key, rows[0].log_key + len(rows)))
    (first, a), (second, b), (third, c) = sorted(runs.items())
    assert (second, third) == (first + 1, first + 2)
    assert [tuple(r) for r in a] == [tuple(r) for r in ingest.ingest_snapshot_run(spark, folder).orderBy("log_key").collect()]
    assert all((r.error_message is not None) == (r.status == "FAILED") for r in rows)
    failed = {r.source_id for r in b if r.status == "FAILED"}
    assert not failed & {r.source_id for r in c}
    done = [(r.source_id, r.source_file) for r in rows if r.step_name == "raw_to_staging" and r.status == "SUCCESS"]
    assert len(done) == len(set(done))
