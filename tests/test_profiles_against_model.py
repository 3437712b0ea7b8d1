"""Record-level profiles against brute-force Python over the sample tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest

from tidemark.plans import records
from tidemark.sources.snapshots import parse_lines
from tidemark.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def parsed(folder):
    lines = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    datasets = pq.read_table(f"{folder}/datasets.parquet").to_pylist()
    return model.files_by_source(lines, datasets), {d["source_id"]: d["shape"] for d in datasets}


def test_cube_shape_profile(spark, folder, parsed):
    files_by, _ = parsed
    expected = {}
    for sid, files in files_by.items():
        for name, recs in files.items():
            width = len(recs[0][1]) if recs and recs[0][0] == 1 else None
            rows = [f for no, f in recs if no > 1 and len(f) == width]
            dims = [tuple(v.strip(" ") for v in f[:-1]) for f in rows]
            members = [len({d[i] for d in dims}) for i in range(width - 1)] if width else []
            product = math.prod(members) if members else 1
            cells = len(set(dims))
            fill = cells / product if product else None
            expected[name] = (sid, width, members, len(rows), cells, fill, sum(1 for f in rows if f[-1] == ".."))
    got = {r.file_name: (r.source_id, r.n_fields, list(r.members), r.records, r.distinct_cells,
                         r.fill, r.missing) for r in records.cube_shape_profile(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        g, e = got[k], expected[k]
        assert g[:5] == e[:5] and g[6] == e[6], k
        assert (g[5] is None and e[5] is None) or math.isclose(g[5], e[5]), k


def test_cube_shape_profile_groups_cells_before_it_counts_them(spark, small):
    # Only the header lines, which give the widths, are still parsed when the counts are read.
    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    t = Tables(spark, small)
    assert splits(records.cube_shape_profile(spark, small)) == splits(parse_lines(t.snapshot_lines, t.datasets))


def test_parse_failure_profile(spark, folder, parsed):
    files_by, _ = parsed
    expected = {}
    for sid, files in files_by.items():
        c = Counter()
        for recs in files.values():
            for no, f in recs:
                if no == 1 or len(f) < 2:
                    continue
                c["records"] += 1
                c["missing_marker"] += f[-1] == ".."
                value, overflow = model.try_integer(f[-2], 4)
                c["bad_year"] += value is None and not overflow
                c["bad_measure"] += f[-1] != ".." and model.try_decimal(f[-1]) is None
                c["padded"] += any(v.startswith(" ") or v.endswith(" ") for v in f[:-2])
        if c["records"]:
            expected[sid] = tuple(c[k] for k in ("records", "missing_marker", "bad_year", "bad_measure", "padded"))
    got = {r.source_id: tuple(r)[1:] for r in records.parse_failure_profile(spark, folder).collect()}
    assert got == expected


def test_missing_cell_share(spark, folder, parsed):
    files_by, _ = parsed
    expected = {}
    for sid, files in files_by.items():
        with_data = [f for f in sorted(files) if any(no > 1 for no, _ in files[f])]
        if not with_data:
            continue
        per_year = defaultdict(lambda: [0, 0])
        for no, f in files[with_data[-1]]:
            if no == 1 or len(f) < 2:
                continue
            year, _ = model.try_integer(f[-2], 4)
            if year is None:
                continue
            per_year[year][0] += 1
            per_year[year][1] += f[-1] == ".."
        for year, (cells, missing) in per_year.items():
            expected[(sid, year)] = (cells, missing, missing / cells)
    got = {(r.source_id, r.year): (r.cells, r.missing, r.share) for r in records.missing_cell_share(spark, folder).collect()}
    assert got == expected
