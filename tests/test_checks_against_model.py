"""Load checks, label checks and approximate profiles against brute-force Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import records

LIMITS = {"incidence": ("diagnosis_icd10", "sex", "age_group"), "father_age": ("educational_level", "age")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    lines = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{folder}/datasets.parquet").to_pylist()
    metadata = pq.read_table(f"{folder}/cube_metadata.parquet").to_pylist()
    return lines, model.files_by_source(lines, datasets), {d["source_id"]: d["shape"] for d in datasets}, metadata


def _reason(fields, shape):
    s = model.SHAPES[shape]
    if len(fields) != s["labels"] + 2:
        return "field_count"
    if model.try_integer(fields[s["labels"]], 4)[1]:
        return "year_overflow"
    if s["count_digits"] and model.try_integer(fields[s["labels"] + 1], s["count_digits"])[1]:
        return "count_overflow"
    if any(len(fields[i]) > n for i, n in enumerate(s["limits"])):
        return "label_too_long"
    return None


def test_quarantine_and_column_limits(spark, folder, tables):
    lines, files_by, shape, _ = tables
    raw = {(r["file_name"], r["line_no"]): r["line"] for r in lines}
    bad, limits = set(), {}
    for sid, files in files_by.items():
        if shape[sid] not in model.SHAPES:
            continue
        s = model.SHAPES[shape[sid]]
        for name, recs in files.items():
            for no, f in recs:
                if no == 1:
                    continue
                why = _reason(f, shape[sid])
                if why:
                    bad.add((sid, name, no, raw[(name, no)], why))
                if len(f) == s["labels"] + 2:
                    for i, col in enumerate(LIMITS[shape[sid]]):
                        too, longest = limits.get((name, col), (0, 0))
                        limits[(name, col)] = (too + (len(f[i]) > s["limits"][i]), max(longest, len(f[i])))
    assert {tuple(r) for r in records.quarantine_bad_lines(spark, folder).collect()} == bad
    expected = {k: v for k, v in limits.items() if v[0] > 0}
    got = {(r.file_name, r.column_name): (r.too_long, r.max_length) for r in records.check_columns(spark, folder).collect()}
    assert got == expected


def test_route_stats_and_duplicate_keys(spark, folder, tables):
    _, files_by, shape, _ = tables
    stats, dups = {}, {}
    for sid, files in files_by.items():
        for target, spec in model.TARGETS.items():
            if shape[sid] != spec["shape"]:
                continue
            for name, recs in files.items():
                if not model.strict_ok(recs, shape[sid]):
                    continue
                clean, n_route, _ = model.route_rows(recs, target)
                stats[(name, target)] = (n_route, 1 if n_route else None)
                counts, hashes = Counter(), defaultdict(set)
                s = model.SHAPES[shape[sid]]
                for no, f in recs:
                    if no == 1:
                        continue
                    if target != "incidence" and (f[1].strip(" ") == "Average age") != (target == "average_age"):
                        continue
                    year, _ = model.try_integer(f[s["labels"]], 4)
                    if year is None:
                        continue
                    key = tuple(f[i].strip(" ") for i in spec["labels"]) + (str(year),)
                    counts[key] += 1
                    hashes[key].add(model.fingerprint(f, s["labels"] + 2))
                for key, n in counts.items():
                    if n > 1:
                        dups[(name, target, key)] = (sid, n, len(hashes[key]))
    got = {(r.file_name, r.target): (r.route_rows, r.max_extract_id) for r in records.snapshot_route_stats(spark, folder).collect()}
    assert got == stats
    got = {(r.file_name, r.target, tuple(r.key)): (r.source_id, r.n_rows, r.n_hashes)
           for r in records.trim_duplicate_keys(spark, folder).collect()}
    assert got == dups


def test_approximate_profiles_within_bounds(spark, folder, tables):
    lines, files_by, _, _ = tables
    cells, distinct_lines = defaultdict(set), defaultdict(set)
    for r in lines:
        if r["line_no"] > 1:
            distinct_lines[r["source_id"]].add(r["line"])
    labels = defaultdict(Counter)
    per_position = Counter()
    for sid, files in files_by.items():
        for recs in files.values():
            for no, f in recs:
                if no == 1:
                    continue
                cells[sid].add(tuple(v.strip(" ") for v in f[:-1]))
                for p, v in enumerate(f[:-2], start=1):
                    labels[p][v.strip(" ")] += 1
                    per_position[p] += 1
    for r in records.approx_distinct_keys(spark, folder).collect():
        assert abs(r.est_cells - len(cells[r.source_id])) <= 0.05 * len(cells[r.source_id]) + 1
        assert abs(r.est_lines - len(distinct_lines[r.source_id])) <= 0.05 * len(distinct_lines[r.source_id]) + 1
    got = defaultdict(dict)
    for r in records.approx_label_frequencies(spark, folder).collect():
        got[r.position][r.label] = r.est_count
    for p, counter in labels.items():
        assert len(got[p]) == min(100, len(counter))
        for label, n in counter.items():
            if n > 0.01 * per_position[p]:
                assert label in got[p], (p, label)
        for label, est in got[p].items():
            assert abs(est - counter[label]) <= 0.001 * per_position[p]
