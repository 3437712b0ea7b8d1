"""Jobs over two histories or two formats, against brute force.  Planted differences are made up."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from decimal import Decimal

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import combined, merges, replays


def plain_rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_birth_cohorts_equal_brute_force(spark, data_root, name):
    current = replays.history_backfill(spark, f"{data_root}/{name}").filter("is_current").collect()
    by_year = defaultdict(list)
    for r in current:
        if r.target == "average_age" and r.key[0] == "Total" and r.measure is not None:
            by_year[int(r.key[-1])].append(float(r.measure))
    ages = {year: sum(v) / len(v) for year, v in by_year.items()}
    want = {}
    for r in current:
        if r.target == "incidence" and (m := re.fullmatch(r"([0-9]+)-([0-9]+)", r.key[2])) and int(m[1]) <= int(m[2]):
            year = int(r.key[3])
            born = year - int(m[2]), year - int(m[1])
            known = [ages[y] for y in range(born[0], born[1] + 1) if y in ages]
            want[(r.source_id, year, *r.key[:3])] = (None if r.measure is None else int(r.measure), *born, len(known), sum(known) / len(known) if known else None)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in combined.birth_cohort_profile(spark, f"{data_root}/{name}").collect()}
    assert found.keys() == want.keys()
    assert any(w[3] for w in want.values())
    assert all(found[k][:4] == want[k][:4] and found[k][4] == pytest.approx(want[k][4], abs=1e-6) for k in want)


def test_ranges_beyond_the_known_years(spark):
    values = spark.createDataFrame([(2000, 30.0), (2003, 36.0)], "year int, value double")
    ranges = [(a, b) for a, b in itertools.product(range(1997, 2007), repeat=2) if a <= b]
    found = combined.cohort_means(spark.createDataFrame(ranges, "born_from int, born_to int"), values).collect()
    for r in found:
        known = [v for y, v in ((2000, 30.0), (2003, 36.0)) if r.born_from <= y <= r.born_to]
        assert (r.known_years, r.father_age) == (len(known), sum(known) / len(known) if known else None)
    assert combined.cohort_means(spark.createDataFrame([(1, 2)], "born_from int, born_to int"), values.limit(0)).first()[2:] == (0, None)


def test_planted_differences_of_all_kinds_are_found(spark, small, tmp_path):
    folder = tmp_path / "changed"
    for name in ("datasets", "cube_releases"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines = pq.read_table(f"{small}/snapshot_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{small}/datasets.parquet").to_pylist()
    cubes = pq.read_table(f"{small}/cube_releases.parquet").to_pylist()
    stamp = lambda name: re.search(r"_(\d{8}_\d{6})", name)[1]
    files = {(r["source_id"], stamp(r["file_name"])): r["file_name"] for r in lines}
    matched = [c for c in cubes if (c["source_id"], stamp(c["file_name"])) in files]
    changed, dropped = (files[c["source_id"], stamp(c["file_name"])] for c in matched[:2])
    lines = [r for r in lines if r["file_name"] != dropped and not (r["file_name"] == changed and r["line_no"] == 3)]
    for r in lines:
        if r["file_name"] == changed and r["line_no"] in (2, 4):
            old = r["line"]
            r["line"] = re.sub(r"[^,;|]*$", "99.9", old) if r["line_no"] == 2 else old.replace('"', '"Strange ', 1)
    spark.createDataFrame(lines, "source_id string, file_name string, line_no int, line string").write.parquet(f"{folder}/snapshot_lines.parquet")

    want = Counter()
    parsed = model.files_by_source(lines, datasets)
    for cube in cubes:
        name = next((n for n in parsed.get(cube["source_id"], {}) if stamp(n) == stamp(cube["file_name"])), None)
        head = cube["source_id"], cube["file_name"]
        if name is None:
            want[(*head, "no_csv", None, None, None, None)] += 1
            continue
        members = [next(d["labels"] for d in cube["dims"] if d["id"] == i) for i in cube["dim_ids"]]
        cells = {(int(year), tuple(rest)): v for (year, *rest), v in zip(itertools.product(*members), cube["values"], strict=True)}
        csv = defaultdict(set)
        for line_no, f in parsed[cube["source_id"]][name]:
            if line_no > 1 and len(f) == len(members) + 1:
                value = model.try_decimal(f[-1])
                csv[model.try_integer(f[-2], 4)[0], tuple(x.strip(" ") for x in f[:-2])].add(None if value is None else Decimal(value))
        for key, values in csv.items():
            for value in values:
                if key not in cells or value != cells[key]:
                    want[(*head, "differs" if key in cells else "csv_only", *key, cells.get(key), value)] += 1
        for key in cells.keys() - csv.keys():
            if cells[key] is not None:
                want[(*head, "cube_only", *key, cells[key], None)] += 1
    assert plain_rows(combined.compare_response_formats(spark, str(folder))) == want
    assert {k[2] for k in want} == {"differs", "csv_only", "cube_only", "no_csv"}


def test_bucketed_merge_equals_the_merge(spark, small):
    assert plain_rows(merges.bucketed_merge(spark, small)) == plain_rows(merges.scd2_merge(spark, small).select(*merges.T.history_columns))
