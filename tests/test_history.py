"""The golden type-2 scenario on a small invented incidence source, merged file by file and
replayed in one job; plus merge laws."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.bucketed import merge_into_buckets, read_buckets, write_buckets
from tidemark.operators.history import close_flagged, merge_snapshot, open_versions, undo_last_load
from tidemark.plans.common import Batch, loader_files
from tidemark.plans.replays import backfill_histories
from tidemark.sources.tables import Tables
from tidemark.spec import INCIDENCE_TARGET as T

# A made-up incidence source: five snapshots exercising every type-2 transition.
HEADER = '"Diagnosis","Sex","Age group","Year","Cases"'


def row(diag, count, year="2020"):
    return f'"{diag}","Both sexes","All ages","{year}",{count}'


SNAPSHOTS = {
    1: [row("A", 10), row("B", 20), row("C", 30), row("D", ".."), row("E", 50), row("X", 60, "n/a")],
    2: [row("A", 10), row("B", 21), row("D", ".."), row(" E ", 50), row("F", 70)],
    3: [],
    4: [row("A", 10), row("B", 21), row("D", ".."), row(" E ", 50), row("F", 70), row("C", 30)],
    5: [row("X", 60, "n/a")],
}


def t(n):
    return dt.datetime(2024, 1, n)


def name(n):
    return f"GOLD_202401{n:02d}_000000.csv"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    datasets = spark.createDataFrame(
        [("GOLD", "incidence", ",", "STAGING.GOLD_ST1", ["ODS.GOLD_HISTORY_INCIDENCE"])],
        "source_id string, shape string, delimiter string, staging_table string, history_targets array<string>",
    )
    lines = [("GOLD", name(n), 1, HEADER) for n in SNAPSHOTS]
    lines += [("GOLD", name(n), i + 2, text) for n, rows in SNAPSHOTS.items() for i, text in enumerate(rows)]
    spark.createDataFrame(lines, "source_id string, file_name string, line_no int, line string").write.parquet(
        f"{root}/snapshot_lines.parquet"
    )
    datasets.write.parquet(f"{root}/datasets.parquet")
    return Tables(spark, str(root))


def _after(rows):
    return sorted((r.diagnosis_icd10, r.incidence_count, r.valid_from, r.valid_to, r.extract_id) for r in rows)


EXPECTED_AFTER_4 = sorted(
    [
        ("A", 10, t(1), None, 1),
        ("B", 20, t(1), t(2), 1),
        ("B", 21, t(2), None, 2),
        ("C", 30, t(1), t(2), 1),
        ("C", 30, t(4), None, 4),
        ("D", None, t(1), None, 1),
        ("E", 50, t(1), t(2), 1),
        ("E", 50, t(2), None, 2),
        ("F", 70, t(2), None, 2),
    ]
)


def _merge_files(spark, tables, upto):
    files = loader_files(tables, "incidence")
    history = T.empty_history(spark)
    for n in range(1, upto + 1):
        one = files.filter(F.col("file_name") == name(n))
        batch = Batch(tables, one, T, n)
        history = spark.createDataFrame(merge_snapshot(history, batch.clean, batch.batches, T).collect(), history.schema)
    return history


def test_file_by_file_merge(spark, golden):
    history = _merge_files(spark, golden, 4)
    assert _after(history.collect()) == EXPECTED_AFTER_4
    current = {r.diagnosis_icd10 for r in history.filter("is_current").collect()}
    assert current == {"A", "B", "C", "D", "E", "F"}


def test_snapshot_with_only_null_years_closes_everything(spark, golden):
    history = _merge_files(spark, golden, 5)
    rows = history.collect()
    assert not [r for r in rows if r.is_current]
    assert sorted(r.diagnosis_icd10 for r in rows if r.valid_to == t(5)) == ["A", "B", "C", "D", "E", "F"]


def test_one_job_replay_equals_file_by_file(spark, golden):
    replayed = backfill_histories(golden)["incidence"]
    merged = _merge_files(spark, golden, 5)
    cols = T.history_columns
    assert sorted(map(tuple, replayed.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))


def test_merging_the_same_snapshot_again_changes_nothing(spark, golden):
    files = loader_files(golden, "incidence").filter(F.col("file_name") == name(2))
    batch = Batch(golden, files, T, 2)
    once = merge_snapshot(_merge_files(spark, golden, 1), batch.clean, batch.batches, T)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge_snapshot(once, batch.clean, batch.batches, T)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_parts_add_up_to_the_merge(spark, golden):
    base = _merge_files(spark, golden, 1)
    files = loader_files(golden, "incidence").filter(F.col("file_name") == name(2))
    batch = Batch(golden, files, T, 2)
    closed = close_flagged(base, batch.clean, batch.batches, T, "_changed")
    closed = close_flagged(spark.createDataFrame(closed.collect(), closed.schema), batch.clean, batch.batches, T, "_missing")
    opened = open_versions(batch.clean, base, batch.batches, T)
    parts = closed.unionByName(opened)
    merged = merge_snapshot(base, batch.clean, batch.batches, T)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, merged.collect()))


def test_undoing_a_merge_restores_the_history(spark, golden):
    for upto in (2, 4, 5):
        before, after = _merge_files(spark, golden, upto - 1), _merge_files(spark, golden, upto)
        assert sorted(map(tuple, undo_last_load(after).collect())) == sorted(map(tuple, before.collect()))


def _scans_below_exchanges(plan: str, name: str) -> list[bool]:
    """For each scan of the table ``name`` in a plan's text: whether an exchange stands above it."""
    above, found = [], []
    for line in plan.splitlines():
        node = re.sub(r"^[\s:+-]*", "", line)
        depth = len(line) - len(node)
        above = [(d, n) for d, n in above if d < depth] + [(depth, node)]
        if "Scan parquet" in node and name in node:
            found.append(any("Exchange" in n for _, n in above))
    return found


def test_bucketed_merge_equals_the_merge_and_moves_no_history(spark, golden, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for upto in range(1, 5):
            history = _merge_files(spark, golden, upto)
            files = loader_files(golden, "incidence").filter(F.col("file_name") == name(upto + 1))
            batch = Batch(golden, files, T, upto + 1)
            table, path = f"golden_{upto}", f"{tmp_path}/{upto}"
            # A repeated current version, which must neither vanish nor open anything twice.
            current = history.filter("is_current").union(history.filter("is_current").limit(1))
            stored = write_buckets(current, table, path, T, 8)
            # Only the list of sources is sent to all tasks, as Spark does with small tables.
            merged = merge_into_buckets(stored, batch.clean, F.broadcast(batch.batches), T)
            scans = _scans_below_exchanges(merged._jdf.queryExecution().executedPlan().toString(), table)
            assert scans == [False, False]
            expected = merge_snapshot(current, batch.clean, batch.batches, T)
            rows = lambda df: sorted(map(repr, df.select(*T.history_columns).collect()))
            assert rows(merged) == rows(expected)
            spark.sql(f"DROP TABLE {table}")
            assert rows(read_buckets(spark, table, path, T, 8)) == rows(current)
            spark.sql(f"DROP TABLE {table}")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
