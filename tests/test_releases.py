"""Holding back suspect releases, and figures shown outdated, against going through files one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import model
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import releases


def held_back(contents, max_loss):
    """(held, newly lost) of each release in order, given the keys of each."""
    out, published, before = [], None, None
    for keys in contents:
        lost = len((published & before) - keys) if published is not None else 0
        held = published is not None and lost > Decimal(str(max_loss)) * len(published)
        out.append((held, lost))
        before = keys
        published = published if held else keys
    return out


@pytest.mark.parametrize("name, max_loss", [("odd", 0.1), ("sf0.001", 0.02)])
def test_held_releases_equal_one_by_one(spark, data_root, name, max_loss, tmp_path):
    datasets, lines = (pq.read_table(f"{data_root}/{name}/{t}.parquet").to_pylist() for t in ("datasets", "snapshot_lines"))
    sources = {d["source_id"] for d in datasets if d["shape"] == "incidence"}
    want = {}
    for source, files in model.files_by_source(lines, datasets).items():
        if source not in sources:
            continue
        usable, history = [], []
        for file in sorted(files):
            clean, n, repeated = model.route_rows(files[file], "incidence") if model.strict_ok(files[file], "incidence") else ({}, 1, True)
            want[file] = ("rejected" if repeated else "empty", None, 0, 0)
            if n and not repeated:
                usable.append((file, clean))
        for (file, clean), (held, lost) in zip(usable, held_back([set(c) for _, c in usable], max_loss), strict=True):
            opened = closed = 0
            if not held:
                at = model.name_time(file)
                model.merge(history, clean, at, 0)
                opened, closed = (sum(v[time] == at for v in history) for time in ("valid_from", "valid_to"))
            want[file] = ("held" if held else "published", lost, opened, closed)
    found = releases.hold_suspect_releases(spark, f"{data_root}/{name}", max_loss, str(tmp_path)).collect()
    assert {r.file_name: tuple(r)[2:] for r in found} == want and len(found) == len(want)
    held = {r.file_name for r in spark.read.parquet(f"{tmp_path}/held-files").collect()}
    assert held == {file for file, w in want.items() if w[0] == "held"} != set()


def test_long_series_of_losses(spark):
    """Each source is a trial with made-up keys, most of which come and go."""
    rng = random.Random(3)
    trials = {f"S{i}": [{k for k in range(8) if rng.random() < 0.6} for _ in range(9)] for i in range(80)}
    cells = [(s, k, seq) for s, contents in trials.items() for seq, keys in enumerate(contents, 1) for k in keys]
    files = [(s, seq, len(keys)) for s, contents in trials.items() for seq, keys in enumerate(contents, 1)]
    cells = spark.createDataFrame(cells, "source_id string, k int, seq int")
    found = releases.losses(cells, spark.createDataFrame(files, "source_id string, seq int, n_keys bigint"), ["source_id", "k"], F.lit(Decimal("0.2")))
    got = {(r.source_id, r.seq): (r.held, r.newly_lost) for r in releases.decisions(found, F.shiftright("seq", 2)).collect()}
    want = {(s, seq): w for s, contents in trials.items() for seq, w in enumerate(held_back(contents, 0.2), 1) if seq > 1}
    assert got == want
    assert any(want.get((s, seq), "-")[0] is True and want.get((s, seq + 1), "-")[0] is True for s in trials for seq in range(2, 9))


def test_outdated_figures_equal_one_by_one(spark, small, tmp_path):
    """The log is made up: it loads the stored files of each source in a random order, some twice."""
    rng = random.Random(1)
    datasets, lines = (pq.read_table(f"{small}/{t}.parquet").to_pylist() for t in ("datasets", "snapshot_lines"))
    shapes = {d["source_id"]: d["shape"] for d in datasets}
    parsed = model.files_by_source(lines, datasets)
    loads = [(s, f) for s, files in parsed.items() for f in files for _ in range(rng.choice((1, 1, 2)))]
    rng.shuffle(loads)
    start = dt.datetime(2026, 1, 1)
    log = [(i, 1, "raw_to_staging", s, f, "t", "SUCCESS", None, start + dt.timedelta(hours=i // 3 * 5)) for i, (s, f) in enumerate(loads)]
    for name in ("datasets", "snapshot_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(log, spark.read.parquet(f"{small}/load_log.parquet").schema).write.parquet(f"{tmp_path}/load_log.parquet")

    want, last = Counter(), {}
    for key, _, _, source, file, *_, at in log:
        for target, about in model.TARGETS.items():
            if about["shape"] != shapes[source] or not model.strict_ok(parsed[source][file], about["shape"]):
                continue
            clean, n, repeated = model.route_rows(parsed[source][file], target)
            if not n or repeated:
                continue
            newest, open_rows = last.get((source, target), (("", {}), []))
            want.update((*row, at) for row in open_rows)
            rows = []
            for k in clean.keys() | newest[1].keys() if file < newest[0] else ():
                shown, new = (None if k not in c or c[k][0] is None else Decimal(c[k][0]) for c in (clean, newest[1]))
                change = "not_shown" if k not in clean else "withdrawn" if k not in newest[1] else "differs" if shown != new else None
                if change:
                    rows.append((key, source, target, file, newest[0], (*k[:-1], str(k[-1])), change, shown, new, at))
            last[source, target] = (max(newest, (file, clean), key=lambda x: x[0]), rows)
    want.update((*row, None) for _, rows in last.values() for row in rows)
    found = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in releases.outdated_figures_shown(spark, str(tmp_path)).collect())
    assert found == want
    assert {(row[2], row[6]) for row in want} >= {("incidence", change) for change in ("differs", "not_shown", "withdrawn")}
