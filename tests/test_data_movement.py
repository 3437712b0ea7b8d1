"""How often jobs over whole snapshots parse, move and group their rows, read from Spark's plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.insertion import insert_snapshots, version_columns
from tidemark.operators.replay import replay
from tidemark.operators.staging import duplicate_keys, repeated_hashes
from tidemark.plans import releases
from tidemark.spec import AVERAGE_AGE_TARGET as TARGET

CELLS = "source_id string, file_name string, year int, educational_level string, avg_father_age decimal(10,1), record_hash string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cells(spark, *rows):
    """Made-up figures of one source: (day, label, fingerprint)."""
    return spark.createDataFrame([("S", f"S_2020010{day}_000000.csv", 2019, label, None, text) for day, label, text in rows], CELLS)


def test_a_replay_moves_the_cells_once_and_groups_nothing(spark):
    rows = cells(spark, (1, "a", "x"), (2, "a", "x"), (3, "a", "x"), (4, "a", "y"), (1, "b", "x"), (3, "b", "x"))
    files = rows.select("source_id", "file_name").distinct().withColumns({"run_ts": F.to_timestamp_ntz(F.substring("file_name", 3, 8), F.lit("yyyyMMdd")), "extract_id": F.lit(1)})
    history = replay(rows, files, TARGET)
    assert plan(history).count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan(history)
    found = {(r.educational_level, r.record_hash, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()}
    assert found == {("a", "x", 1, 4), ("a", "y", 4, None), ("b", "x", 1, 2), ("b", "x", 3, 4)}


def test_a_replay_onto_a_history_sorts_by_numbers_and_gathers_only_open_versions(spark):
    rows = cells(spark, (1, "a", "y"), (2, "a", "y"), (1, "b", "x"))
    files = rows.select("source_id", "file_name").distinct().withColumns({"run_ts": F.to_timestamp_ntz(F.substring("file_name", 3, 8), F.lit("yyyyMMdd")), "extract_id": F.lit(1)})
    # A made-up history in which one figure has two open versions.
    start = F.to_timestamp_ntz(F.lit("2019-12-31"), F.lit("yyyy-MM-dd"))
    opened = {"valid_from": start, "valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True), "extract_id": F.lit(0).cast("bigint"), "loaded_ts": start}
    base = cells(spark, (0, "a", "x"), (0, "a", "y")).withColumns(opened).select(*TARGET.history_columns)
    history = replay(rows, files, TARGET, base)
    last_union = plan(history).rindex("Union")
    assert "Sort [_key_hash" in plan(history) and "collect_set" not in plan(history)[:last_union]
    found = {(r.educational_level, r.record_hash, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()}
    assert found == {("a", "x", 31, 1), ("a", "y", 31, None), ("b", "x", 1, 2)}


def test_outdated_figures_are_paired_without_sorting_them(spark, small):
    assert "SortAggregate" not in plan(releases.outdated_figures_shown(spark, small))


def test_inserted_snapshots_are_joined_to_versions_without_grouping_them(spark):
    rows = cells(spark, (1, "a", "x"), (2, "a", "x"))
    files = rows.select("source_id", "file_name", F.lit(True).alias("fresh"), F.lit(True).alias("merges"))
    none = TARGET.empty_history(spark).select("*", F.lit("").alias("first_file"), F.lit("").alias("closed_by")).select(*version_columns(TARGET))
    merged = insert_snapshots(none, rows, files, TARGET)
    assert "min_by" not in plan(merged)
    assert [(r.first_file, r.closed_by) for r in merged.collect()] == [("S_20200101_000000.csv", None)]


def test_only_rows_that_may_share_a_key_are_grouped(spark):
    rows = cells(spark, (1, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "b", "x"), (2, "a", "x"))
    assert repeated_hashes(rows, ["file_name", "year", "educational_level"]).count() == 1
    assert [(r.educational_level, r.n_rows, r.n_hashes) for r in duplicate_keys(rows, TARGET).collect()] == [("a", 3, 2)]
