"""The distributed jobs against the sequential model on the sample tables."""

from __future__ import annotations

from collections import Counter

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import merges, records, replays


@pytest.fixture(scope="module")
def tables(small):
    lines = pq.read_table(f"{small}/snapshot_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{small}/datasets.parquet").to_pylist()
    history = pq.read_table(f"{small}/incidence_history.parquet").to_pylist()
    return lines, datasets, history


def test_scan_matches_model(spark, small, tables):
    lines, datasets, _ = tables
    expected = Counter()
    for sid, files in model.files_by_source(lines, datasets).items():
        delim = {d["source_id"]: d["delimiter"] for d in datasets}[sid]
        if delim != ",":
            continue
        for name, recs in files.items():
            for line_no, fields in recs:
                if line_no > 1:
                    expected[(name, line_no, tuple(fields))] += 1
    got = Counter((r.file_name, r.line_no, tuple(r.fields)) for r in records.scan_csv_comma(spark, small).collect())
    assert got == expected


def test_strict_load_matches_model(spark, small, tables):
    lines, datasets, _ = tables
    shape = {d["source_id"]: d["shape"] for d in datasets}
    expected = {}
    for sid, files in model.files_by_source(lines, datasets).items():
        if shape[sid] in model.SHAPES:
            for name, recs in files.items():
                expected[name] = model.strict_ok(recs, shape[sid])
    got = {r.file_name: r.accepted for r in records.load_strict(spark, small).collect()}
    assert got == expected


def test_backfill_matches_model(spark, small, tables):
    lines, datasets, _ = tables
    shape = {d["source_id"]: d["shape"] for d in datasets}
    expected = Counter()
    for target, spec in model.TARGETS.items():
        for sid, files in model.files_by_source(lines, datasets).items():
            if shape[sid] != spec["shape"]:
                continue
            for v in model.replay_source(files, spec["shape"], target):
                m = None if v["measure"] is None else float(v["measure"])
                key = tuple(str(k) for k in v["key"])
                expected[(target, sid, key, m, v["valid_from"], v["valid_to"], v["is_current"], v["extract_id"])] += 1
    got = Counter(
        (r.target, r.source_id, tuple(r.key), None if r.measure is None else float(r.measure), r.valid_from,
         r.valid_to, r.is_current, r.extract_id)
        for r in replays.history_backfill(spark, small).collect()
    )
    assert got == expected


def _model_history(tables, replay_all):
    lines, datasets, history = tables
    shape = {d["source_id"]: d["shape"] for d in datasets}
    files_by = model.files_by_source(lines, datasets)
    expected = Counter()
    for sid in [s for s in shape if shape[s] == "incidence"]:
        h = [
            {"key": (r["diagnosis_icd10"], r["sex"], r["age_group"], r["year"]), "measure": r["incidence_count"],
             "valid_from": r["valid_from"], "valid_to": r["valid_to"], "is_current": r["is_current"],
             "record_hash": r["record_hash"], "extract_id": r["extract_id"], "loaded_ts": r["loaded_ts"]}
            for r in history if r["source_id"] == sid
        ]
        files = files_by.get(sid, {})
        if replay_all:
            h = model.replay_source(files, "incidence", "incidence", h)
        else:
            ok = [n for n in sorted(files) if model.strict_ok(files[n], "incidence")]
            if ok:
                clean, n, dup = model.route_rows(files[ok[0]], "incidence")
                if n > 0 and not dup:
                    model.merge(h, clean, model.name_time(ok[0]), 1)
        for v in h:
            expected[(sid, tuple(str(k) for k in v["key"]), v["measure"], v["valid_from"], v["valid_to"],
                      v["is_current"], v["record_hash"], v["extract_id"], v["loaded_ts"])] += 1
    return expected


def _rows(df):
    return Counter(
        (r.source_id, (r.diagnosis_icd10, r.sex, r.age_group, str(r.year)), r.incidence_count, r.valid_from,
         r.valid_to, r.is_current, r.record_hash, r.extract_id, r.loaded_ts)
        for r in df.collect()
    )


def test_merge_matches_model(spark, small, tables):
    assert _rows(merges.scd2_merge(spark, small)) == _model_history(tables, replay_all=False)


def test_rebuild_matches_model(spark, small, tables):
    assert _rows(replays.history_rebuild_from_backup(spark, small)) == _model_history(tables, replay_all=True)
