"""Staging, per-record parsing, histories and revision reports against the sequential model."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import merges, records, replays


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    lines = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{folder}/datasets.parquet").to_pylist()
    history = pq.read_table(f"{folder}/incidence_history.parquet").to_pylist()
    return model.files_by_source(lines, datasets), {d["source_id"]: d["shape"] for d in datasets}, history


def _staged(files_by, shape, kind):
    s = model.SHAPES[kind]
    out = {}
    for sid, files in files_by.items():
        if shape[sid] != kind:
            continue
        for name, recs in files.items():
            if not model.strict_ok(recs, kind):
                continue
            for no, f in recs:
                if no == 1:
                    continue
                year = model.try_integer(f[s["labels"]], 4)[0]
                if kind == "incidence":
                    measure = model.try_integer(f[4], 10)[0]
                else:
                    measure = model.try_decimal(f[3])
                out[(name, no)] = (*f[: s["labels"]], year, measure, model.fingerprint(f, s["labels"] + 2))
    return out


def test_stage_and_routes(spark, folder, tables):
    files_by, shape, _ = tables
    inc = _staged(files_by, shape, "incidence")
    got = {(r.file_name, r.line_no): tuple(r)[2:8] for r in records.stage_incidence(spark, folder).collect()}
    assert got == inc
    assert all(r.extract_id == 1 for r in records.stage_incidence(spark, folder).select("extract_id").distinct().collect())
    kept = {k: v for k, v in inc.items() if v[3] is not None and all(x is not None for x in v[:3])}
    assert {(r.file_name, r.line_no) for r in records.drop_null_keys(spark, folder).collect()} == set(kept)
    fa = _staged(files_by, shape, "father_age")
    got = {(r.file_name, r.line_no): tuple(r)[2:7] for r in records.stage_father_age(spark, folder).collect()}
    assert got == fa
    avg = {k for k, v in fa.items() if v[1].strip(" ") == "Average age"}
    assert {(r.file_name, r.line_no) for r in records.route_average_rows(spark, folder).collect()} == avg
    assert {(r.file_name, r.line_no) for r in records.route_count_rows(spark, folder).collect()} == set(fa) - avg
    rescaled = {
        (r.file_name, r.line_no): r.father_count for r in records.rescale_decimal(spark, folder).collect()
    }
    for k, count in rescaled.items():
        m = fa[k][3]
        assert count == (None if m is None else int(m.quantize(Decimal(1), rounding=ROUND_HALF_UP)))


def test_per_record_parsing(spark, folder, tables):
    files_by, shape, _ = tables
    years, measures, hashes, trims = {}, {}, {}, Counter()
    for sid, files in files_by.items():
        for name, recs in files.items():
            for no, f in recs:
                if no == 1:
                    continue
                if len(f) >= 2:
                    years[(name, no)] = (f[-2], *model.try_integer(f[-2], 4))
                    if shape[sid] in ("father_age", "prevalence", "rating"):
                        measures[(name, no)] = (f[-1], model.try_decimal(f[-1]))
                    for p, v in enumerate(f[:-2], start=1):
                        trims[(name, no, p, v, v.strip(" "))] += 1
                if shape[sid] in model.SHAPES:
                    hashes[(name, no)] = model.fingerprint(f, model.SHAPES[shape[sid]]["labels"] + 2)
    assert {(r.file_name, r.line_no): (r.raw, r.value, r.overflow) for r in records.try_integer(spark, folder).collect()} == years
    assert {(r.file_name, r.line_no): (r.raw, r.value) for r in records.try_decimal(spark, folder).collect()} == measures
    assert {(r.file_name, r.line_no): r.record_hash for r in records.record_hash(spark, folder).collect()} == hashes
    assert Counter(tuple(r) for r in records.trim_keys(spark, folder).collect()) == trims


def test_father_age_histories(spark, folder, tables):
    files_by, shape, _ = tables
    for target, job in (("average_age", replays.history_average_age), ("father_counts", replays.history_father_counts)):
        expected = Counter()
        for sid, files in files_by.items():
            if shape[sid] != "father_age":
                continue
            for v in model.replay_source(files, "father_age", target):
                m = None if v["measure"] is None else Decimal(v["measure"])
                expected[(sid, tuple(str(k) for k in v["key"]), m, v["valid_from"], v["valid_to"], v["is_current"],
                          v["record_hash"], v["extract_id"], v["loaded_ts"])] += 1
        df = job(spark, folder)
        labels = ["educational_level"] if target == "average_age" else ["educational_level", "age"]
        got = Counter(
            (r.source_id, tuple([*(r[c] for c in labels), str(r.year)]), None if r[4 - (target == "average_age")] is None
             else Decimal(r[4 - (target == "average_age")]), r.valid_from, r.valid_to, r.is_current, r.record_hash,
             r.extract_id, r.loaded_ts)
            for r in df.collect()
        )
        assert got == expected, target


def test_history_incidence(spark, folder, tables):
    files_by, shape, history = tables
    expected = Counter()
    for sid in [s for s in shape if shape[s] == "incidence"]:
        h = [{"key": (r["diagnosis_icd10"], r["sex"], r["age_group"], r["year"]), "measure": r["incidence_count"],
              "valid_from": r["valid_from"], "valid_to": r["valid_to"], "is_current": r["is_current"],
              "record_hash": r["record_hash"], "extract_id": r["extract_id"], "loaded_ts": r["loaded_ts"]}
             for r in history if r["source_id"] == sid]
        files = files_by.get(sid, {})
        if files:
            oldest = sorted(files)[0]
            if model.strict_ok(files[oldest], "incidence"):
                clean, n, dup = model.route_rows(files[oldest], "incidence")
                if n > 0 and not dup:
                    model.merge(h, clean, model.name_time(oldest), 1)
        for v in h:
            expected[(sid, tuple(str(k) for k in v["key"]), v["measure"], v["valid_from"], v["valid_to"],
                      v["is_current"], v["record_hash"], v["extract_id"], v["loaded_ts"])] += 1
    got = Counter(
        (r.source_id, (r.diagnosis_icd10, r.sex, r.age_group, str(r.year)), r.incidence_count, r.valid_from,
         r.valid_to, r.is_current, r.record_hash, r.extract_id, r.loaded_ts)
        for r in merges.history_incidence(spark, folder).collect()
    )
    assert got == expected
