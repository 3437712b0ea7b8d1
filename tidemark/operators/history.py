"""Type-2 history maintenance.

A history holds one row per version of a business key with ``valid_from``, ``valid_to`` and
``is_current``.  Merging a full snapshot closes versions whose figure changed or vanished and opens
versions for new or changed figures; closed versions never change.

The merge is one shuffle: the current versions of the sources taking part and the snapshot's clean
rows are unioned and grouped by key with a window, which decides per row whether it stays, closes
or opens.  Closed history and the current rows of other sources pass through without moving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import TS, Target


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: rows flagged current, whatever their valid_to."""
    return history.filter(F.col("is_current"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: valid_from <= t and (valid_to NULL or valid_to > t)."""
    return history.filter(
        (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    )


def duplicate_versions(history: DataFrame, target: Target) -> DataFrame:
    """Groups of rows sharing business key plus valid_from: key columns, valid_from, n_rows."""
    return (
        history.groupBy(*target.key_columns, "valid_from")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def _snapshot_keys(clean: DataFrame, target: Target) -> DataFrame:
    """Per snapshot key the smallest and largest fingerprint delivered for it."""
    return clean.groupBy(*target.key_columns).agg(
        F.min("record_hash").alias("_hash_lo"), F.max("record_hash").alias("_hash_hi")
    )


def _flag_current(current: DataFrame, clean: DataFrame, target: Target) -> DataFrame:
    keys = _snapshot_keys(clean, target)
    joined = current.join(keys, target.key_columns, "left")
    present = F.col("_hash_lo").isNotNull()
    differs = (F.col("_hash_lo") != F.col("record_hash")) | (F.col("_hash_hi") != F.col("record_hash"))
    return joined.withColumn("_changed", present & differs).withColumn("_missing", ~present)


def changed_versions(current: DataFrame, clean: DataFrame, target: Target) -> DataFrame:
    """Current versions whose key is in the snapshot with a different fingerprint (each once)."""
    flagged = _flag_current(current, clean, target)
    return flagged.filter("_changed").select(*current.columns)


def missing_versions(current: DataFrame, clean: DataFrame, sources: DataFrame, target: Target) -> DataFrame:
    """Current versions of the ``sources`` taking part whose key the snapshot no longer holds."""
    taking_part = current.join(sources.select("source_id").distinct(), "source_id", "left_semi")
    return taking_part.join(clean.select(*target.key_columns).distinct(), target.key_columns, "left_anti")


def new_or_changed(clean: DataFrame, current: DataFrame, target: Target) -> DataFrame:
    """Snapshot rows with no current version of equal key and fingerprint."""
    return clean.join(
        current.select(*target.key_columns, "record_hash"), [*target.key_columns, "record_hash"], "left_anti"
    )


def close_flagged(history: DataFrame, clean: DataFrame, batches: DataFrame, target: Target, which: str) -> DataFrame:
    """The whole history with the current versions flagged ``which`` ("_changed" or "_missing")
    closed at their source's run_ts.  Only sources whose batch has route rows take part."""
    active = batches.filter(F.col("route_rows") > 0).select("source_id", "run_ts")
    current = current_rows(history)
    others = history.filter(~F.col("is_current")).unionByName(current.join(active, "source_id", "left_anti"))
    taking_part = current.join(active, "source_id")
    flagged = _flag_current(taking_part, clean, target)
    closing = F.col(which)
    updated = flagged.withColumn(
        "valid_to", F.when(closing, F.col("run_ts")).otherwise(F.col("valid_to"))
    ).withColumn("is_current", ~closing)
    return others.unionByName(updated.select(*history.columns))


def open_versions(clean: DataFrame, history: DataFrame, batches: DataFrame, target: Target) -> DataFrame:
    """New current versions for the snapshot rows that need one."""
    active = batches.filter(F.col("route_rows") > 0).select("source_id", "run_ts", "extract_id")
    snapshot = clean.drop("extract_id").join(active.select("source_id"), "source_id", "left_semi")
    fresh = new_or_changed(snapshot, current_rows(history), target)
    return _as_new_versions(fresh.join(active, "source_id"), target)


def _as_new_versions(rows: DataFrame, target: Target) -> DataFrame:
    return rows.select(
        *target.key_columns,
        F.col(target.measure).cast(target.measure_type).alias(target.measure),
        F.col("run_ts").cast(TS).alias("valid_from"),
        F.lit(None).cast(TS).alias("valid_to"),
        F.lit(True).alias("is_current"),
        "record_hash",
        F.col("extract_id").cast("bigint").alias("extract_id"),
        F.col("run_ts").cast(TS).alias("loaded_ts"),
    )


def merge_snapshot(history: DataFrame, clean: DataFrame, batches: DataFrame, target: Target) -> DataFrame:
    """Merge one full snapshot per source into ``history``.

    ``clean`` holds the snapshot's clean rows (trimmed, non-NULL keys) with ``source_id``;
    ``batches`` has one row per source taking part: source_id, run_ts, extract_id, route_rows and
    failed (for example duplicate keys).  A source with no route rows, or a failed one, keeps its
    history.  Otherwise each current version is kept when the snapshot delivers its key with the
    same fingerprint, else closed at run_ts; each snapshot row with no current version of equal
    fingerprint opens a version valid from run_ts.
    """
    keys = target.key_columns
    cols = target.history_columns
    active = batches.filter((F.col("route_rows") > 0) & ~F.coalesce(F.col("failed"), F.lit(False))).select(
        "source_id", F.col("run_ts").alias("_run_ts"), F.col("extract_id").alias("_run_extract_id")
    )
    current = current_rows(history)
    passthrough = history.filter(~F.col("is_current")).unionByName(current.join(active, "source_id", "left_anti"))

    old = current.join(active, "source_id").withColumn("_is_new", F.lit(False))
    new = (
        clean.join(active, "source_id")
        .select(
            *keys,
            F.col(target.measure).cast(target.measure_type).alias(target.measure),
            "record_hash",
            "_run_ts",
            "_run_extract_id",
        )
        .withColumn("_is_new", F.lit(True))
    )
    both = old.unionByName(new, allowMissingColumns=True)
    by_key = Window.partitionBy(*keys)
    both = both.withColumn("_new_hash", F.max(F.when(F.col("_is_new"), F.col("record_hash"))).over(by_key))
    same = (~F.col("_is_new")) & (F.col("record_hash") == F.col("_new_hash"))
    both = both.withColumn("_n_same", F.sum(F.when(same, 1).otherwise(0)).over(by_key))

    closing = (~F.col("_is_new")) & (F.col("_new_hash").isNull() | (F.col("record_hash") != F.col("_new_hash")))
    decided = both.filter(~F.col("_is_new") | (F.col("_n_same") == 0)).select(
        *keys,
        target.measure,
        F.when(F.col("_is_new"), F.col("_run_ts")).otherwise(F.col("valid_from")).cast(TS).alias("valid_from"),
        F.when(F.col("_is_new"), F.lit(None))
        .when(closing, F.col("_run_ts"))
        .otherwise(F.col("valid_to"))
        .cast(TS)
        .alias("valid_to"),
        (F.col("_is_new") | ~closing).alias("is_current"),
        "record_hash",
        F.when(F.col("_is_new"), F.col("_run_extract_id")).otherwise(F.col("extract_id")).cast("bigint").alias(
            "extract_id"
        ),
        F.when(F.col("_is_new"), F.col("_run_ts")).otherwise(F.col("loaded_ts")).cast(TS).alias("loaded_ts"),
    )
    return passthrough.select(*cols).unionByName(decided.select(*cols))


def undo_last_load(history: DataFrame) -> DataFrame:
    """The history as it was before each source's last load.

    A load opens and closes versions at one instant, so the last one happened at the source's latest
    valid_from or valid_to.  Versions opened then are removed, and versions closed then are current again;
    repeated rows stay repeated.  Only one row per source is joined to the history, which doesn't move
    unless there are very many sources.
    """
    last = history.groupBy("source_id").agg(F.max(F.greatest("valid_from", "valid_to")).alias("_last"))
    reopened = F.coalesce(F.col("valid_to") == F.col("_last"), F.lit(False))
    return (
        history.join(last, "source_id")
        .filter(~F.col("valid_from").eqNullSafe(F.col("_last")))
        .withColumn("is_current", F.col("is_current") | reopened)
        .withColumn("valid_to", F.when(~reopened, F.col("valid_to")))
        .select(*history.columns)
    )
