"""Merging snapshots into a type-2 history in any order, from the history alone.

A version says more than its figure: the file that opened it and every merged file up to the one that
closed it delivered this figure.  So a snapshot that comes late needs no earlier snapshot.  It cuts the
versions valid at its time, its own figures go between the pieces, and equal neighbours become one version
again.  A snapshot that is newer than all others cuts nothing and only extends, closes or opens versions.

Versions here name their files, ``first_file`` and ``closed_by`` (NULL while current), instead of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import name_day, rank_within
from tidemark.session import cut_lineage
from tidemark.spec import Target


def version_columns(target: Target) -> list[str]:
    return [*target.key_columns, target.measure, "record_hash", "first_file", "closed_by"]


def _unbroken(sequence: DataFrame, files: DataFrame) -> DataFrame:
    """Per source, the stretches of earlier files with no fresh file between them: their first and last
    file, and the file merged next."""
    fresh = files.filter("fresh").groupBy("source_id").agg(F.collect_list("file_name").alias("_fresh"))
    place = F.size(F.filter("_fresh", lambda name: name < F.col("file_name")))
    stretches = sequence.filter("NOT fresh").join(fresh, "source_id").groupBy("source_id", place.alias("_place")).agg(
        F.min("file_name").alias("first"), F.max("file_name").alias("last"), F.max_by("next_file", "file_name").alias("next")
    )
    return stretches.groupBy("source_id").agg(F.collect_list(F.struct("first", "last", "next")).alias("_stretches"))


def insert_snapshots(versions: DataFrame, cells: DataFrame, files: DataFrame, target: Target) -> DataFrame:
    """``versions`` after merging the fresh snapshots at their places by name.

    ``files``: one row per file of the sources taking part (source_id, file_name, ``fresh``, ``merges``),
    earlier ones included.  A fresh file may have been merged before; what it delivered then is replaced.
    ``cells``: the clean rows of the fresh files that merge, unique per file and key.  Versions that closed
    before a source's first fresh file never change and can be left out.
    """
    keys = target.key_columns
    merged = files.filter("merges").select("source_id", "file_name", "fresh")
    sequence = cut_lineage(rank_within(merged, "source_id", ["file_name"], name_day(), "_seq", following={"file_name": "next_file"}), "sequence")

    open_end = F.col("closed_by").isNull()
    met = F.filter("_stretches", lambda s: (s["last"] >= F.col("first_file")) & (open_end | (s["first"] < F.col("closed_by"))))
    piece = F.transform(
        met,
        lambda s: F.struct(
            F.greatest("first_file", s["first"]).alias("first_file"),
            F.when(F.col("closed_by") <= s["last"], F.col("closed_by")).otherwise(s["next"]).alias("next_file"),
        ),
    )
    figure = [*keys, target.measure, "record_hash"]
    kept = versions.join(_unbroken(sequence, files), "source_id").select(*figure, F.inline(piece))
    added = cells.join(sequence, ["source_id", "file_name"]).select(
        *keys, F.col(target.measure).cast(target.measure_type).alias(target.measure), "record_hash", F.col("file_name").alias("first_file"), "next_file"
    )

    in_order = Window.partitionBy(*keys).orderBy("first_file")
    continues = F.lag("next_file").over(in_order).eqNullSafe(F.col("first_file")) & F.lag("record_hash").over(in_order).eqNullSafe(F.col("record_hash"))
    goes_on = (F.lead("first_file").over(in_order) == F.col("next_file")) & F.lead("record_hash").over(in_order).eqNullSafe(F.col("record_hash"))
    rows = kept.unionByName(added).select("*", continues.alias("_follows"), F.coalesce(goes_on, F.lit(False)).alias("_goes_on"))
    # The first piece of a version has its figure and first file, the last piece has its end.
    bounds = rows.filter("NOT _follows OR NOT _goes_on")
    end = F.when(F.col("_goes_on"), F.lead("next_file").over(in_order)).otherwise(F.col("next_file"))
    return bounds.withColumn("closed_by", end).filter("NOT _follows").select(*version_columns(target))
