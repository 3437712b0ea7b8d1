"""Merge parts, staging replacement, metadata reports and log appends against brute-force Python."""

from __future__ import annotations

from collections import Counter

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import audit, merges, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    read = {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist()
            for n in ("snapshot_lines", "datasets", "incidence_history", "cube_metadata", "load_log")}
    read["files_by"] = model.files_by_source(read["snapshot_lines"], read["datasets"])
    read["shape"] = {d["source_id"]: d["shape"] for d in read["datasets"]}
    return read


def _snapshots(tables):
    """Per incidence source: (oldest accepted file, clean rows, route rows, duplicate?)."""
    out = {}
    for sid, files in tables["files_by"].items():
        if tables["shape"][sid] != "incidence":
            continue
        ok = [n for n in sorted(files) if model.strict_ok(files[n], "incidence")]
        if ok:
            clean_all = []
            for no, f in files[ok[0]]:
                if no == 1:
                    continue
                year = model.try_integer(f[3], 4)[0]
                if year is not None:
                    clean_all.append((no, tuple(v.strip(" ") for v in f[:3]) + (year,),
                                      model.try_integer(f[4], 10)[0], model.fingerprint(f, 5)))
            out[sid] = (ok[0], clean_all, model.route_rows(files[ok[0]], "incidence")[1])
    return out


def _key(h):
    return (h["diagnosis_icd10"], h["sex"], h["age_group"], h["year"])


def test_changed_missing_new(spark, folder, tables):
    snaps = _snapshots(tables)
    current = [h for h in tables["incidence_history"] if h["is_current"]]
    changed, missing, fresh = Counter(), Counter(), Counter()
    for h in current:
        if h["source_id"] not in snaps:
            continue
        rows = snaps[h["source_id"]][1]
        same_key = [r for r in rows if r[1] == _key(h)]
        part = (h["source_id"], *_key(h), h["incidence_count"], h["valid_from"], h["record_hash"], h["extract_id"])
        if any(r[3] != h["record_hash"] for r in same_key):
            changed[part] += 1
        if not same_key:
            missing[part] += 1
    for sid, (name, rows, _) in snaps.items():
        have = {(_key(h), h["record_hash"]) for h in current if h["source_id"] == sid}
        for no, key, count, digest in rows:
            if (key, digest) not in have:
                fresh[(sid, name, no, *key[3:], *key[:3], count, digest)] += 1

    def as_part(r):
        return (r.source_id, r.diagnosis_icd10, r.sex, r.age_group, r.year, r.incidence_count, r.valid_from,
                r.record_hash, r.extract_id)

    assert Counter(as_part(r) for r in merges.changed_keys(spark, folder).collect()) == changed
    assert Counter(as_part(r) for r in merges.missing_keys(spark, folder).collect()) == missing
    assert Counter(tuple(r) for r in merges.new_or_changed(spark, folder).collect()) == fresh
    opened = Counter((r.source_id, r.year, r.diagnosis_icd10, r.sex, r.age_group, r.incidence_count, r.record_hash)
                     for r in merges.scd2_open_versions(spark, folder).collect()
                     if r.valid_from == model.name_time(snaps[r.source_id][0]) and r.is_current)
    assert opened == Counter((k[0], k[3], k[4], k[5], k[6], k[7], k[8]) for k in fresh.elements())
    closed = {(r.source_id, r.year, r.diagnosis_icd10, r.sex, r.age_group, r.valid_from): r.valid_to
              for r in merges.scd2_close_changed(spark, folder).collect() if not r.is_current and r.valid_to}
    for part in changed:
        assert closed[(part[0], part[4], part[1], part[2], part[3], part[6])] == model.name_time(snaps[part[0]][0])


def test_guard_and_replace_staging(spark, folder, tables):
    files_by, shape = tables["files_by"], tables["shape"]
    guarded = {sid for sid, files in files_by.items()
               if shape[sid] == "incidence" and any(all(no == 1 for no, _ in recs) for recs in files.values())}
    expected = Counter(tuple(h[c] for c in ("source_id", "year", "diagnosis_icd10", "sex", "age_group",
                                             "incidence_count", "valid_from", "valid_to", "is_current",
                                             "record_hash", "extract_id", "loaded_ts"))
                       for h in tables["incidence_history"] if h["source_id"] in guarded)
    assert Counter(tuple(r) for r in merges.guard_empty_snapshot(spark, folder).collect()) == expected
    last = {}
    for sid, files in files_by.items():
        if shape[sid] == "incidence":
            ok = [n for n in sorted(files) if model.strict_ok(files[n], "incidence")]
            if ok:
                last[sid] = ok[-1]
    got = Counter((r.source_id, r.file_name) for r in records.replace_staging(spark, folder).collect())
    assert got == Counter({(sid, name): sum(1 for no, _ in files_by[sid][name] if no > 1)
                           for sid, name in last.items() if any(no > 1 for no, _ in files_by[sid][name])})


def test_append_with_defaults(spark, folder, tables):
    log = tables["load_log"]
    failed = sorted((r for r in log if r["status"] == "FAILED"), key=lambda r: r["log_key"])
    top = max(r["log_key"] for r in log)
    rows = {r.log_key: r for r in audit.append_with_defaults(spark, folder).collect()}
    assert len(rows) == len(log) + len(failed)
    for i, f in enumerate(failed, start=1):
        r = rows[top + i]
        assert (r.extract_id, r.step_name, r.source_id, r.source_file, r.target_table, r.status, r.error_message) == (
            f["extract_id"], f["step_name"], f["source_id"], f["source_file"], f["target_table"], "SKIPPED", None)
