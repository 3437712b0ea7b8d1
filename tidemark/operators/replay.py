"""Replaying a sequence of full snapshots into a type-2 history in one job.

Merging a source's snapshots one after another gives, per key, a version for every run of
consecutive merged snapshots that deliver the key with the same fingerprint.  A version opens at
the first snapshot of its run and closes at the snapshot that follows its last one, or stays open.
So instead of looping over files, the replay numbers each source's *effective* snapshots (those
that actually merge: accepted, non-empty on the route, no duplicate key), lines up every key's
rows by that number with window functions, and cuts runs where the number skips or the fingerprint
changes.  One shuffle by key does it, whatever the number of snapshots.

An optional starting history joins in as "snapshot 0": its open versions continue while the first
snapshots deliver their key with an equal fingerprint and close otherwise; closed versions and
sources without effective snapshots pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import name_day, rank_within
from tidemark.session import cut_lineage
from tidemark.spec import TS, Target

# Stands for "no next snapshot" while taking a maximum over timestamps.
_OPEN_END = "9999-12-31 23:59:59"


def number_snapshots(effective: DataFrame) -> DataFrame:
    """Effective snapshots with their place in the source's sequence (``_seq`` from 1) and the
    run time of the next effective snapshot (``_next_ts``, NULL for the last)."""
    return rank_within(
        effective.select("source_id", "file_name", "run_ts", "extract_id"),
        "source_id",
        ["file_name"],
        name_day(),
        "_seq",
        following={"run_ts": "_next_ts"},
    )


def replay(cells: DataFrame, effective: DataFrame, target: Target, base: DataFrame | None = None) -> DataFrame:
    """The history after merging every effective snapshot of every source in name order.

    ``cells``: clean rows (source_id, file_name, key columns, measure, record_hash), unique per
    file and key.  ``effective``: one row per snapshot that merges (source_id, file_name, run_ts,
    extract_id), including snapshots whose clean rows are all gone (they close every version).
    ``base``: the history to start from, in the target's history columns, or None for empty.
    """
    keys = target.key_columns
    cols = target.history_columns
    # One small row per snapshot.  Once written, its size is known, and the cells needn't move to be joined with it.
    snaps = cut_lineage(number_snapshots(effective), "snapshots")
    rows = cells.select(*keys, target.measure, "record_hash", "source_id", "file_name").join(
        snaps, ["source_id", "file_name"]
    )
    rows = rows.select(
        *keys,
        F.col(target.measure).cast(target.measure_type).alias(target.measure),
        "record_hash",
        "_seq",
        F.col("run_ts").cast(TS).alias("_run_ts"),
        F.col("_next_ts").cast(TS).alias("_next_ts"),
        F.col("extract_id").cast("bigint").alias("_run_extract_id"),
    )

    passthrough = None
    if base is not None:
        firsts = snaps.filter(F.col("_seq") == 1).select("source_id", F.col("run_ts").cast(TS).alias("_first_ts"))
        current = base.filter(F.col("is_current"))
        passthrough = base.filter(~F.col("is_current")).unionByName(current.join(firsts, "source_id", "left_anti"))
        base_hashes = F.collect_set("record_hash").over(Window.partitionBy(*keys))
        start = current.join(firsts, "source_id").withColumns({"_seq": F.lit(0), "_base_hashes": base_hashes})
        rows = start.unionByName(rows, allowMissingColumns=True)

    # Led by a number, as the labels of a source begin alike and are slow to sort by.
    rows = rows.withColumn("_key_hash", F.xxhash64(*keys))
    by_key = Window.partitionBy("_key_hash", *keys)
    in_order = by_key.orderBy("_seq")

    def same(neighbour, step: int) -> Column:
        found = (neighbour("_seq").over(in_order) == F.col("_seq") + step) & (neighbour("record_hash").over(in_order) == F.col("record_hash"))
        return F.coalesce(found, F.lit(False))

    follows = same(F.lag, -1)
    if base is not None:
        # A key may have several open versions, each of which carries the fingerprints of all.
        extended = F.array_contains(F.lag("_base_hashes").over(in_order), F.col("record_hash"))
        follows = F.when(F.col("_seq") == 1, F.coalesce(extended, F.lit(False))).otherwise(follows)
    rows = rows.select("*", follows.alias("_follows"), same(F.lead, 1).alias("_goes_on"))

    # A run's first row has the version's figure and start, its last row has the end.  The rows between them
    # are left out, so the row after a first one is the same run's last.
    bounds = rows.filter("_seq = 0 OR NOT _follows OR NOT _goes_on")
    run_end = F.when(F.col("_goes_on"), F.lead("_next_ts").over(in_order)).otherwise(F.col("_next_ts"))
    if base is None:
        opened = bounds.withColumn("valid_to", run_end).filter("NOT _follows")
        return opened.withColumns(
            {"valid_from": F.col("_run_ts"), "is_current": F.col("valid_to").isNull(), "extract_id": F.col("_run_extract_id"), "loaded_ts": F.col("_run_ts")}
        ).select(*cols)

    # Open versions of the starting history continue along the run that extends them, which has no first row.
    extends = (F.col("_seq") >= 1) & F.col("_follows") & (F.lag("_seq").over(in_order) == 0)
    bounds = bounds.select("*", run_end.alias("_run_end"), extends.alias("_extends"))
    open_end = F.lit(_OPEN_END).cast(TS)
    bounds = bounds.select(
        "*",
        F.max(F.when(F.col("_extends"), F.col("record_hash"))).over(by_key).alias("_carry_hash"),
        F.max(F.when(F.col("_extends"), F.coalesce("_next_ts", open_end))).over(by_key).alias("_carry_end"),
    )
    is_base = F.col("_seq") == 0
    continuing = F.coalesce(F.col("_carry_hash") == F.col("record_hash"), F.lit(False))
    still_open = continuing & (F.col("_carry_end") == open_end)
    base_end = F.when(still_open, F.col("valid_to")).when(continuing, F.col("_carry_end")).otherwise(F.col("_first_ts"))
    merged = bounds.filter("_seq = 0 OR NOT _follows").select(
        *keys,
        target.measure,
        F.when(is_base, F.col("valid_from")).otherwise(F.col("_run_ts")).cast(TS).alias("valid_from"),
        F.when(is_base, base_end).otherwise(F.col("_run_end")).cast(TS).alias("valid_to"),
        F.when(is_base, still_open).otherwise(F.col("_run_end").isNull()).alias("is_current"),
        "record_hash",
        F.when(is_base, F.col("extract_id")).otherwise(F.col("_run_extract_id")).alias("extract_id"),
        F.when(is_base, F.col("loaded_ts")).otherwise(F.col("_run_ts")).cast(TS).alias("loaded_ts"),
    )
    return passthrough.select(*cols).unionByName(merged.select(*cols))
