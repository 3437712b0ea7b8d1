"""Multi-snapshot history jobs: backfill, per-target histories and rebuild from a backup.

Each job decides per file and target whether the file merges (accepted by the strict load, rows on
the route, no duplicate key) and hands the effective files and their clean rows to the one-job
replay.  No loop over files runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.replay import replay
from tidemark.operators.staging import clean_rows, files_with_duplicates
from tidemark.plans.common import (
    loader_files,
    parse_together,
    staged_rows,
    sources_of_shape,
    write_table,
)
from tidemark.session import cut_lineage, work_path
from tidemark.sources.tables import Tables
from tidemark.spec import AVERAGE_AGE_TARGET, FATHER_COUNTS_TARGET, INCIDENCE_TARGET, Target


class TargetFiles:
    """The files of one target's shape with, per file, whether it merges and why not.

    ``files`` needs source_id, file_name, run_ts, accepted, extract_id and the target's route_count;
    ``staged`` are the rows of the accepted ones.
    """

    def __init__(self, target: Target, files: DataFrame, staged: DataFrame):
        self.clean = clean_rows(staged.filter(target.route()), target)
        dups = files_with_duplicates(self.clean, target).select("file_name").withColumn("_dup", F.lit(True))
        route_n = F.when(F.col("accepted"), F.col(f"{target.name}_rows")).otherwise(0)
        dup = F.coalesce(F.col("_dup"), F.lit(False))
        # One small row per file.  Once written, its size is known, and the rows needn't move to be joined with it.
        self.files = cut_lineage(
            files.join(dups, "file_name", "left")
            .withColumn(
                "status",
                F.when(~F.col("accepted"), F.lit("rejected"))
                .when(dup, F.lit("duplicate_key"))
                .when(route_n == 0, F.lit("empty_route"))
                .otherwise(F.lit("merged")),
            )
            .withColumn("route_rows", route_n.cast("bigint"))
            .drop("_dup"),
            "judged",
        )
        self.effective = self.files.filter(F.col("status") == "merged").select(
            "source_id", "file_name", "run_ts", "extract_id"
        )
        self.cells = self.clean.join(self.effective.select("file_name"), "file_name", "left_semi")

    def history(self, target: Target, base: DataFrame | None = None) -> DataFrame:
        return replay(self.cells, self.effective, target, base)


def _files(t: Tables, shape_name: str, extract_id: Column | int | None) -> DataFrame:
    files = loader_files(t, shape_name)
    eid = F.col("file_rank") if extract_id is None else (extract_id if isinstance(extract_id, Column) else F.lit(extract_id))
    return files.withColumn("extract_id", eid.cast("bigint"))


def _father_age_history(spark: SparkSession, data_dir: str, target: Target, extract_id: int | None) -> DataFrame:
    t = Tables(spark, data_dir)
    tf = TargetFiles(target, _files(t, "father_age", extract_id), staged_rows(t, "father_age"))
    return write_table(tf.history(target), f"history-{target.name}", partition_by=["is_current"])


def history_average_age(spark: SparkSession, data_dir: str, extract_id: int | None = None) -> DataFrame:
    """Type-2 history of the mean-age rows of every father-age source, built from all its files
    in name order, starting empty.  Files rejected or with a duplicate key are skipped; a file
    without mean-age rows leaves the history as it is.  A version's extract_id is the rank by name of
    the file that opened it among all of its source's files, unless one id is given for all."""
    return _father_age_history(spark, data_dir, AVERAGE_AGE_TARGET, extract_id)


def history_father_counts(spark: SparkSession, data_dir: str, extract_id: int | None = None) -> DataFrame:
    """Type-2 history of the father counts (every non-average row, totals included) of every
    father-age source, built from all its files in name order, starting empty.  extract_id is as in
    :func:`history_average_age`."""
    return _father_age_history(spark, data_dir, FATHER_COUNTS_TARGET, extract_id)


def _long_form(history: DataFrame, target: Target) -> DataFrame:
    key = F.array(*[F.col(c) for c in target.key_labels], F.col("year").cast("string"))
    return history.select(
        F.lit(target.name).alias("target"),
        "source_id",
        key.alias("key"),
        F.col(target.measure).cast("decimal(12,1)").alias("measure"),
        "valid_from",
        "valid_to",
        "is_current",
        "record_hash",
        "extract_id",
    )


def backfill_histories(t: Tables) -> dict[str, DataFrame]:
    """Per target, the history that merging every accepted file of every source in name order
    gives, starting empty, with extract_id = the file's rank within its source."""
    parse_together(t)
    out = {}
    for target, shape_name in (
        (INCIDENCE_TARGET, "incidence"),
        (AVERAGE_AGE_TARGET, "father_age"),
        (FATHER_COUNTS_TARGET, "father_age"),
    ):
        files = _files(t, shape_name, None)
        out[target.name] = TargetFiles(target, files, staged_rows(t, shape_name)).history(target)
    return out


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three histories built in one job from every retained snapshot, in one long form."""
    t = Tables(spark, data_dir)
    targets = {INCIDENCE_TARGET.name: INCIDENCE_TARGET, AVERAGE_AGE_TARGET.name: AVERAGE_AGE_TARGET,
               FATHER_COUNTS_TARGET.name: FATHER_COUNTS_TARGET}
    parts = [_long_form(h, targets[name]) for name, h in backfill_histories(t).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _rebuild(t: Tables) -> TargetFiles:
    return TargetFiles(INCIDENCE_TARGET, _files(t, "incidence", None), staged_rows(t, "incidence"))


def rebuild_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a rebuild from backup skips, with the reason: rejected by the strict load, or a key
    repeated after trimming."""
    tf = _rebuild(Tables(spark, data_dir))
    return tf.files.filter(F.col("status").isin("rejected", "duplicate_key")).select(
        "source_id", "file_name", "status"
    )


def history_rebuild_from_backup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Restore the incidence history from its backup and replay every retained snapshot of each
    incidence source in name order (extract_id = 1 + the file's 0-based rank).

    Writes two tables under ``root`` (a new folder by default): ``skipped-files``, with the reason
    for each, and ``history-incidence``, which is returned."""
    t = Tables(spark, data_dir)
    root = root or work_path(spark, "history-rebuild")
    tf = _rebuild(t)
    write_table(
        tf.files.filter(F.col("status").isin("rejected", "duplicate_key")).select("source_id", "file_name", "status"),
        "skipped-files",
        root=root,
    )
    sources = sources_of_shape(t.datasets, "incidence").select("source_id")
    backup = t.incidence_history.join(sources, "source_id", "left_semi").select(*INCIDENCE_TARGET.history_columns)
    return write_table(tf.history(INCIDENCE_TARGET, backup), "history-incidence", partition_by=["is_current"], root=root)
