"""Merging snapshots into a history without moving the history.

The current versions are stored in buckets by business key, as Spark distributes rows for a join on that
key.  A merge then shuffles the snapshot only, however long the history: each bucket meets its part of the
snapshot where it lies.  Closed versions take no part in merges and are kept apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import TS, Target


def write_buckets(current: DataFrame, table: str, path: str, target: Target, buckets: int) -> DataFrame:
    """Store current versions as the catalog table ``table`` with its files under ``path``, a new folder.

    Spark uses buckets for joins if they are as many as its shuffle partitions, or more."""
    keys = target.key_columns
    # Dealt out as the buckets are, so that each bucket is one file.
    dealt = current.repartition(buckets, *keys)
    dealt.write.format("parquet").option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return current.sparkSession.table(table)


def read_buckets(spark: SparkSession, table: str, path: str, target: Target, buckets: int) -> DataFrame:
    """The table again in a session whose catalog doesn't know it."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in target.empty_history(spark).schema)
    keys = ", ".join(target.key_columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def merge_into_buckets(current: DataFrame, clean: DataFrame, batches: DataFrame, target: Target) -> DataFrame:
    """Merge one full snapshot per source into the ``current`` versions of a bucketed history.

    Takes the same ``clean`` rows and ``batches`` as :func:`tidemark.operators.history.merge_snapshot` and
    decides alike.  Returns the current versions afterwards and those that the merge closed.
    """
    keys = target.key_columns
    active = batches.filter((F.col("route_rows") > 0) & ~F.coalesce("failed", F.lit(False))).select(
        "source_id", F.col("run_ts").cast(TS).alias("_run_ts"), F.col("extract_id").cast("bigint").alias("_run_extract_id")
    )
    snapshot = clean.drop("extract_id").join(active, "source_id")

    delivered = snapshot.select(*keys, F.col("record_hash").alias("_new_hash"))
    old = current.join(active.drop("_run_extract_id"), "source_id", "left").join(delivered, keys, "left")
    closing = F.col("_run_ts").isNotNull() & ~F.coalesce(F.col("_new_hash") == F.col("record_hash"), F.lit(False))
    kept = old.select(
        *keys,
        target.measure,
        "valid_from",
        F.when(closing, F.col("_run_ts")).otherwise(F.col("valid_to")).alias("valid_to"),
        (~closing).alias("is_current"),
        "record_hash",
        "extract_id",
        "loaded_ts",
    )

    # An equality of fingerprints would become part of the join key, by which nothing is bucketed.
    same_key = reduce(lambda a, b: a & b, (F.col(f"s.{k}") == F.col(f"c.{k}") for k in keys))
    same_hash = F.col("s.record_hash").between(F.col("c.record_hash"), F.col("c.record_hash"))
    opened = snapshot.alias("s").join(current.alias("c"), same_key & same_hash, "left_anti").select(
        *keys,
        F.col(target.measure).cast(target.measure_type).alias(target.measure),
        F.col("_run_ts").alias("valid_from"),
        F.lit(None).cast(TS).alias("valid_to"),
        F.lit(True).alias("is_current"),
        "record_hash",
        F.col("_run_extract_id").alias("extract_id"),
        F.col("_run_ts").alias("loaded_ts"),
    )
    return kept.unionByName(opened)
