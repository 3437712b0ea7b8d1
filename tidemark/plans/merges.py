"""Single-snapshot history jobs over the incidence history.

Each job takes one snapshot file per incidence source (which one depends on the job), stages it and
applies the merge, or one of its parts, to the stored incidence history.  All sources are handled
in the same Spark job: the per-source decisions (run time, guard, duplicate-key failure) travel as
columns of a small per-source table, never through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import name_time
from tidemark.operators import history as H
from tidemark.operators.bucketed import merge_into_buckets, write_buckets
from tidemark.operators.staging import typed_lines, verdicts
from tidemark.plans.common import (
    DEFAULT_EXTRACT_ID,
    DEFAULT_INSTANT,
    DEFAULT_RUN_TS,
    Batch,
    first_file,
    lines_of,
    loader_files,
    sources_of_shape,
    ts_lit,
    write_table,
)
from tidemark.session import cut_lineage, work_path
from tidemark.sources.tables import Tables
from tidemark.spec import INCIDENCE_TARGET as T

_PART_COLUMNS = [
    "source_id",
    "year",
    "diagnosis_icd10",
    "sex",
    "age_group",
    "incidence_count",
    "valid_from",
    "record_hash",
    "extract_id",
]


def _oldest_accepted(t: Tables, extract_id: int) -> Batch:
    files = loader_files(t, "incidence").filter("accepted")
    return Batch(t, first_file(files), T, extract_id)


def _oldest(t: Tables, extract_id: int) -> Batch:
    """Each source's first file by name, picked before any line is parsed."""
    sources = sources_of_shape(t.datasets, "incidence")
    names = t.snapshot_lines.join(sources.select("source_id"), "source_id", "left_semi")
    first = cut_lineage(names.groupBy("source_id").agg(F.min("file_name").alias("file_name")), "first-files")
    typed = cut_lineage(typed_lines(lines_of(t, first), sources, T.shape), "typed")
    files = verdicts(typed).withColumn("run_ts", name_time("file_name"))
    return Batch(t, cut_lineage(files, "files"), T, extract_id, typed)


def _report(batch: Batch) -> DataFrame:
    status = F.when(F.col("failed"), "FAILED").when(F.col("route_rows") == 0, "SKIPPED").otherwise("SUCCESS")
    return batch.batches.select("source_id", "file_name", "run_ts", "route_rows", status.alias("status"), "reason")


def _incidence_history(t: Tables) -> DataFrame:
    sources = sources_of_shape(t.datasets, "incidence").select("source_id")
    return t.incidence_history.join(sources, "source_id", "left_semi").select(*T.history_columns)


def scd2_merge(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Merge each incidence source's oldest accepted snapshot into the incidence history and write
    the new history as one complete table (partitioned by is_current)."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, extract_id)
    merged = H.merge_snapshot(t.incidence_history.select(*T.history_columns), batch.clean, batch.batches, T)
    return write_table(merged, "scd2-merge", partition_by=["is_current"])


def bucketed_merge(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """The merge of :func:`scd2_merge` with the current versions stored in buckets by business key, for
    histories that are merged again and again: once stored so, they no longer move (see
    :mod:`tidemark.operators.bucketed`)."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, extract_id)
    history = t.incidence_history.select(*T.history_columns)
    path = work_path(spark, "current")
    table = f"history_{path.rpartition('-')[2]}"
    current = write_buckets(history.filter("is_current"), table, path, T, int(spark.conf.get("spark.sql.shuffle.partitions")))
    merged = merge_into_buckets(current, batch.clean, batch.batches, T)
    out = write_table(history.filter("NOT is_current").unionByName(merged), "bucketed-merge", partition_by=["is_current"])
    # Takes the name out of the catalog; the files stay.
    spark.sql(f"DROP TABLE {table}")
    return out


def merge_report(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Per incidence source, the oldest file a merge takes and whether it is merged, skipped by
    the empty-snapshot guard, or failed (and why)."""
    return _report(_oldest(Tables(spark, data_dir), extract_id))


def history_incidence(
    spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID, root: str | None = None
) -> DataFrame:
    """Merge each incidence source's oldest snapshot file into its history.

    A source whose file the strict load rejects, or whose clean rows repeat a key, keeps its
    history unchanged.  Writes two tables under ``root`` (a new folder by default): ``steps``, with
    what became of each source's file and why, and ``history-incidence``, which is returned.
    """
    t = Tables(spark, data_dir)
    root = root or work_path(spark, "incidence-merge")
    batch = _oldest(t, extract_id)
    write_table(_report(batch), "steps", root=root)
    merged = H.merge_snapshot(_incidence_history(t), batch.clean, batch.batches, T)
    return write_table(merged, "history-incidence", partition_by=["is_current"], root=root)


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose key the snapshot delivers with a different fingerprint."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, 0)
    current = H.current_rows(t.incidence_history)
    return H.changed_versions(current, batch.clean, T).select(*_PART_COLUMNS)


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose key the snapshot no longer delivers (withdrawn figures)."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, 0)
    current = H.current_rows(t.incidence_history)
    return H.missing_versions(current, batch.clean, batch.batches, T).select(*_PART_COLUMNS)


def new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows that open a version: no current version with equal key and fingerprint."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, 0)
    current = H.current_rows(t.incidence_history)
    return H.new_or_changed(batch.clean, current, T).select(
        "source_id", "file_name", "line_no", *T.key_columns[1:], T.measure, "record_hash"
    )


def scd2_close_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with changed versions closed at their source's run time."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, 0)
    return H.close_flagged(t.incidence_history.select(*T.history_columns), batch.clean, batch.batches, T, "_changed")


def scd2_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with vanished keys soft-deleted at their source's run time."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, 0)
    return H.close_flagged(t.incidence_history.select(*T.history_columns), batch.clean, batch.batches, T, "_missing")


def scd2_open_versions(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Only the new current versions a snapshot brings."""
    t = Tables(spark, data_dir)
    batch = _oldest_accepted(t, extract_id)
    return H.open_versions(batch.clean, t.incidence_history, batch.batches, T)


def guard_empty_snapshot(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Merge each incidence source's first header-only file: the history must stay as it was."""
    t = Tables(spark, data_dir)
    files = loader_files(t, "incidence").filter((F.col("data_rows") == 0) & F.col("accepted"))
    batch = Batch(t, first_file(files), T, extract_id)
    history = t.incidence_history.join(files.select("source_id").distinct(), "source_id", "left_semi")
    return H.merge_snapshot(history.select(*T.history_columns), batch.clean, batch.batches, T)


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures as currently published: every version flagged current."""
    return H.current_rows(Tables(spark, data_dir).incidence_history).select(*T.history_columns)


def point_in_time_read(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_INSTANT) -> DataFrame:
    """The figures as the history held them at ``instant``."""
    h = Tables(spark, data_dir).incidence_history
    return H.as_of(h, ts_lit(instant)).select(*T.key_columns, T.measure, "valid_from")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """History versions that break the key of business key plus valid_from."""
    return H.duplicate_versions(Tables(spark, data_dir).incidence_history, T)


def figures_changed_between(
    spark: SparkSession, data_dir: str, start: dt.datetime = DEFAULT_INSTANT, end: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Figures a reader of the history saw change between two instants: added, withdrawn or
    revised, with the value at each instant.  Where several versions of a key are valid at one
    instant (a breach of the history's rules), the one that started last is taken."""
    h = Tables(spark, data_dir).incidence_history
    keys = T.key_columns

    def at(instant, name):
        valid = H.as_of(h, ts_lit(instant))
        return valid.groupBy(*keys).agg(
            F.max_by(T.measure, F.struct("valid_from", "record_hash")).alias(name),
            F.lit(True).alias(f"_{name}"),
        )

    both = at(start, "value_before").join(at(end, "value_after"), keys, "full_outer")
    change = (
        F.when(F.col("_value_before").isNull(), F.lit("added"))
        .when(F.col("_value_after").isNull(), F.lit("withdrawn"))
        .when(~F.col("value_before").eqNullSafe(F.col("value_after")), F.lit("revised"))
    )
    return both.select(*keys, change.alias("change"), "value_before", "value_after").filter(
        F.col("change").isNotNull()
    )


def undo_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidence history as it was before each source's last load, written as a table of its own, so
    that the history before the undo stays readable."""
    restored = H.undo_last_load(Tables(spark, data_dir).incidence_history.select(*T.history_columns))
    return write_table(restored, "history-undone", partition_by=["is_current"])


# Expected-result SQL (DuckDB, input tables as views) stating what the simple history reads return.
CURRENT_ROWS_SQL = """
SELECT source_id, year, diagnosis_icd10, sex, age_group, incidence_count, valid_from, valid_to,
       is_current, record_hash, extract_id, loaded_ts
FROM incidence_history
WHERE is_current
"""

POINT_IN_TIME_READ_SQL = """
SELECT source_id, year, diagnosis_icd10, sex, age_group, incidence_count, valid_from
FROM incidence_history
WHERE valid_from <= TIMESTAMP '2018-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2018-01-01 00:00:00')
"""

DUPLICATE_VERSIONS_SQL = """
SELECT source_id, year, diagnosis_icd10, sex, age_group, valid_from, count(*)::BIGINT AS n_rows
FROM incidence_history
GROUP BY source_id, year, diagnosis_icd10, sex, age_group, valid_from
HAVING count(*) > 1
"""

FIGURES_CHANGED_SQL = """
WITH a AS (
    SELECT source_id, year, diagnosis_icd10, sex, age_group,
           first(incidence_count ORDER BY valid_from DESC, record_hash DESC) AS value_before
    FROM incidence_history
    WHERE valid_from <= TIMESTAMP '2018-01-01 00:00:00'
      AND (valid_to IS NULL OR valid_to > TIMESTAMP '2018-01-01 00:00:00')
    GROUP BY source_id, year, diagnosis_icd10, sex, age_group),
b AS (
    SELECT source_id, year, diagnosis_icd10, sex, age_group,
           first(incidence_count ORDER BY valid_from DESC, record_hash DESC) AS value_after
    FROM incidence_history
    WHERE valid_from <= TIMESTAMP '2027-01-01 00:00:00'
      AND (valid_to IS NULL OR valid_to > TIMESTAMP '2027-01-01 00:00:00')
    GROUP BY source_id, year, diagnosis_icd10, sex, age_group)
SELECT coalesce(a.source_id, b.source_id) AS source_id, coalesce(a.year, b.year) AS year,
       coalesce(a.diagnosis_icd10, b.diagnosis_icd10) AS diagnosis_icd10, coalesce(a.sex, b.sex) AS sex,
       coalesce(a.age_group, b.age_group) AS age_group,
       CASE WHEN a.source_id IS NULL THEN 'added' WHEN b.source_id IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       a.value_before, b.value_after
FROM a FULL OUTER JOIN b
  ON a.source_id = b.source_id AND a.year = b.year AND a.diagnosis_icd10 = b.diagnosis_icd10
 AND a.sex = b.sex AND a.age_group = b.age_group
WHERE a.source_id IS NULL OR b.source_id IS NULL OR a.value_before IS DISTINCT FROM b.value_after
"""

UNDO_LAST_LOAD_SQL = """
WITH last AS (
    SELECT source_id, greatest(max(valid_from), max(valid_to)) AS t FROM incidence_history GROUP BY source_id)
SELECT h.source_id, year, diagnosis_icd10, sex, age_group, incidence_count, valid_from,
       CASE WHEN valid_to = t THEN NULL ELSE valid_to END AS valid_to,
       is_current OR coalesce(valid_to = t, false) AS is_current, record_hash, extract_id, loaded_ts
FROM incidence_history h JOIN last ON h.source_id = last.source_id
WHERE valid_from <> t
"""
