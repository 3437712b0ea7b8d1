"""Shared pieces of the query plans: defaults, table writes and snapshot selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import name_time
from tidemark.operators.staging import (
    clean_rows,
    files_with_duplicates,
    route_rows,
    route_stats,
    staged_from,
    typed_lines,
    verdicts,
)
from tidemark.operators.sequence import name_day, rank_within
from tidemark.session import cut_lineage, work_path
from tidemark.sources.tables import Tables
from tidemark.spec import SHAPE_TARGETS, SHAPES, TS, Target

# Default parameters of the jobs, used when a caller gives none.
DEFAULT_EXTRACT_ID = 1
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_INSTANT = dt.datetime(2018, 1, 1, 0, 0, 0)
DEFAULT_API_ROOT = "https://api.example.org/v1"
DEFAULT_LATE_THRESHOLD_HOURS = 24.0


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the wall-clock time of ``value``, whatever the time
    zones of the Python process and the session."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TS)


def write_table(
    df: DataFrame, label: str, partition_by: list[str] | None = None, root: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    The table goes to ``root``/``label``, which must not exist yet, or without ``root`` to a fresh
    folder in the shared work area.  So a table becomes visible only once its job has committed, and
    a plan never overwrites a path it reads.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{label}" if root else work_path(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def in_file_order(staged: DataFrame) -> DataFrame:
    """Staging rows dealt out in ranges of source, file and line before they are written: a reader of
    one source skips the other files by their statistics, and the number of files follows the
    amount of data."""
    return staged.repartitionByRange("source_id", "file_name", "line_no")


def sources_of_shape(datasets: DataFrame, shape_name: str, staged_only: bool = False) -> DataFrame:
    out = datasets.filter(F.col("shape") == shape_name)
    if staged_only:
        out = out.filter(F.col("staging_table").isNotNull())
    return out


def typed_rows(t: Tables, shape_name: str) -> DataFrame:
    """The parsed lines of a loader shape, materialised once; see :func:`parse_together`."""
    return t.once(("typed", shape_name), lambda: cut_lineage(typed_lines(t.snapshot_lines, t.datasets, SHAPES[shape_name]), "typed"))


def parse_together(t: Tables) -> None:
    """Parse the lines of all loader shapes in one scan, for jobs that need them all."""
    typed = cut_lineage(typed_lines(t.snapshot_lines, t.datasets, *SHAPES.values()), "typed")
    for name in SHAPES:
        t.once(("typed", name), lambda name=name: typed.filter(F.col("shape") == name))


def loader_files(t: Tables, shape_name: str) -> DataFrame:
    """Every file of a loader shape with its strict-load verdict, records per target, run_ts and file_rank."""

    def make():
        # One small row per file, read by the ranking and by several later stages: computed once.
        files = cut_lineage(verdicts(typed_rows(t, shape_name), *SHAPE_TARGETS[shape_name]), "verdicts").withColumn("run_ts", name_time("file_name"))
        return cut_lineage(rank_within(files, "source_id", ["file_name"], name_day(), "file_rank"), "files")

    return t.once(("files", shape_name), make)


def staged_rows(t: Tables, shape_name: str) -> DataFrame:
    """Staging rows (extract_id 0) of every accepted file of a loader shape."""
    return staged_from(typed_rows(t, shape_name), loader_files(t, shape_name).filter("accepted"), SHAPES[shape_name])


def lines_of(t: Tables, files: DataFrame) -> DataFrame:
    """The stored lines of the chosen files only."""
    return t.snapshot_lines.join(files.select("file_name").distinct(), "file_name", "left_semi")


def first_file(files: DataFrame) -> DataFrame:
    """Per source the file with the smallest name among ``files`` (all columns kept)."""
    firsts = files.groupBy("source_id").agg(F.min("file_name").alias("file_name"))
    return files.join(firsts, ["source_id", "file_name"], "left_semi")


class Batch:
    """One snapshot file per source, staged for one target.

    ``files`` has the verdicts on them, and ``typed`` their parsed lines (the job's own by default).
    ``clean`` are the clean rows; ``batches`` has one row per source: source_id, file_name,
    run_ts, extract_id, route_rows, failed and reason.
    """

    def __init__(self, t: Tables, files: DataFrame, target: Target, extract_id: Column | int, typed: DataFrame | None = None):
        typed = typed_rows(t, target.shape.name) if typed is None else typed
        self.staged = staged = staged_from(typed, files.filter("accepted"), target.shape, extract_id)
        self.routed = route_rows(staged, target)
        self.clean = clean_rows(self.routed, target)
        stats = route_stats(staged, target)
        dups = files_with_duplicates(self.clean, target).withColumn("_dup", F.lit(True))
        eid = extract_id if isinstance(extract_id, Column) else F.lit(extract_id)
        # One small row per source, read several times by the merge: computed once.
        self.batches = cut_lineage(
            files.select("source_id", "file_name", "accepted", "run_ts")
            .join(stats, ["source_id", "file_name"], "left")
            .join(dups, ["source_id", "file_name"], "left")
            .select(
                "source_id",
                "file_name",
                "run_ts",
                eid.cast("bigint").alias("extract_id"),
                F.coalesce(F.col("route_rows"), F.lit(0)).alias("route_rows"),
                (~F.col("accepted") | F.coalesce(F.col("_dup"), F.lit(False))).alias("failed"),
                F.when(~F.col("accepted"), F.lit("rejected by strict load"))
                .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate key after trimming"))
                .when(F.coalesce(F.col("route_rows"), F.lit(0)) == 0, F.lit("no rows on route"))
                .alias("reason"),
            ),
            "batches",
        )