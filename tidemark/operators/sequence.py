"""Consecutive numbering of rows in a given order, without moving all rows to one task.

The rows are range-partitioned and sorted; each row gets Spark's partition-local position, the
rows per partition are counted (one small row per partition), and each partition's offset is the
count of all partitions before it.  The sorted rows are checkpointed first so a recomputation after
a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... following ``order`` (ties broken arbitrarily)."""
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    # Written once, so a recomputation after a lost executor cannot renumber the rows.
    ordered = cut_lineage(ordered, "numbered")
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so a single ordered window is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_offset")
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_pos", "_part", "_offset")


def rank_within(
    df: DataFrame,
    group: str,
    order: list[str],
    bucket: Column,
    name: str = "rank",
    following: dict[str, str] | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within its ``group`` in ``order``.

    ``bucket`` must coarsen the order (rows of a smaller bucket come first), for example the
    day of a timestamp.  Rows are numbered within (group, bucket) and shifted by the row count of
    the group's earlier buckets, so no window ever holds a whole large group: each holds one
    bucket's rows or one group's bucket counts.  ``following`` maps columns to names under which
    the next row's values of the same group are added (NULL for the last row).
    """
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order)
    firsts = [F.min_by(c, F.struct(*order)).alias(f"__first_{c}") for c in (following or {})]
    buckets = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"), *firsts)
    by_bucket = Window.partitionBy(group).orderBy("_bucket")
    buckets = buckets.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    for c in following or {}:
        buckets = buckets.withColumn(f"__next_{c}", F.lead(f"__first_{c}").over(by_bucket))
    out = rows.withColumn("_r", F.row_number().over(in_bucket))
    for c, n in (following or {}).items():
        out = out.withColumn(n, F.lead(c).over(in_bucket))
    out = out.join(buckets, [group, "_bucket"])
    for c, n in (following or {}).items():
        out = out.withColumn(n, F.when(F.col("_r") == F.col("_n"), F.col(f"__next_{c}")).otherwise(F.col(n)))
    out = out.withColumn(name, (F.col("_offset") + F.col("_r")).cast("int"))
    helpers = ["_bucket", "_r", "_n", "_offset"]
    helpers += [f"__first_{c}" for c in following or {}] + [f"__next_{c}" for c in following or {}]
    return out.drop(*helpers)


def name_day(group: str = "source_id", name: str = "file_name") -> Column:
    """Order-preserving bucket of snapshot names within a source: the name up to its date
    (<source_id>_<yyyyMMdd>), so one bucket holds a source's files of one day."""
    return F.substring(F.col(name), 1, F.length(F.col(group)) + 9)
