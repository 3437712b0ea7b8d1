"""Structured Streaming forms of the loader's incremental jobs.

Each job reads its input as a file stream and keeps its checkpoint and its state under one root.  A
micro-batch only adds folders named after its batch id.  A restarted query finds in the checkpoint
which files it has taken; it repeats an unfinished batch under the same id and so replaces that
batch's folders, and no input is skipped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import is_snapshot_name, name_time
from tidemark.operators.insertion import insert_snapshots, version_columns
from tidemark.operators.sequence import name_day, rank_within
from tidemark.operators.staging import loader_lines, route_count, typed_columns
from tidemark.plans.replays import TargetFiles
from tidemark.session import cut_lineage, work_path
from tidemark.sources.batches import BatchTable
from tidemark.sources.tables import read_table
from tidemark.spec import INCIDENCE, INCIDENCE_TARGET, Target


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a file stream; ``files_per_batch`` bounds the size of a micro-batch."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def _drain(stream: DataFrame, handler, root: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class VersionStore:
    """The state of the snapshot ingest: how each file was judged, and the versions of every figure.

    A micro-batch writes the versions it may have changed, which are those of its sources that were not
    closed before its first file.  ``changed`` lists these sources and files, so readers know which
    earlier rows are replaced.
    """

    def __init__(self, spark: SparkSession, root: str, target: Target):
        history = target.empty_history(spark)
        names = F.lit("").alias("first_file"), F.lit("").alias("closed_by")
        self.target = target
        self.files = BatchTable(spark, f"{root}/files", spark.createDataFrame([], "source_id string, file_name string, merges boolean").schema)
        self.versions = BatchTable(spark, f"{root}/versions", history.select("*", *names).select(*version_columns(target)).schema)
        self.changed = BatchTable(spark, f"{root}/changed", spark.createDataFrame([], "source_id string, since string").schema)

    def known_files(self, before: Column) -> DataFrame:
        """Every file that batches ``before`` a point brought, as last judged."""
        judged = self.files.read().filter(before)
        return judged.groupBy("source_id", "file_name").agg(F.max_by("merges", "batch").alias("merges"))

    def current(self, before: Column) -> DataFrame:
        """The versions as batches ``before`` a point left them."""
        later = Window.partitionBy("source_id").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        changed = self.changed.read().filter(before).withColumn("replaced_from", F.min("since").over(later)).drop("since")
        rows = self.versions.read().join(changed, ["source_id", "batch"])
        return rows.filter("replaced_from IS NULL OR closed_by < replaced_from").select(*version_columns(self.target))

    def merge(self, judged: TargetFiles, batch_id: int) -> None:
        """Merge one batch's files at their places by name, reading versions but no earlier lines."""
        before = F.col("batch") < batch_id
        fresh = cut_lineage(judged.files.select("source_id", "file_name", (F.col("status") == "merged").alias("merges")), "fresh")
        changed = fresh.groupBy("source_id").agg(F.min("file_name").alias("since"))
        known = self.known_files(before).join(changed, "source_id", "left_semi").join(fresh, ["source_id", "file_name"], "left_anti")
        files = known.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
        open_then = self.current(before).join(changed, "source_id").filter("closed_by IS NULL OR closed_by >= since").drop("since")
        self.versions.add(insert_snapshots(open_then, judged.cells, files, self.target), batch_id)
        self.files.add(fresh, batch_id)
        self.changed.add(changed, batch_id)

    def history(self) -> DataFrame:
        """The type-2 history: extract_id is the rank by name of the file that opened a version among all
        files of its source."""
        every = F.lit(True)
        ranks = rank_within(self.known_files(every).drop("merges"), "source_id", ["file_name"], name_day(), "extract_id")
        rows = self.current(every).join(ranks.withColumnRenamed("file_name", "first_file"), ["source_id", "first_file"])
        opened = name_time("first_file")
        times = {"valid_from": opened, "valid_to": name_time("closed_by"), "is_current": F.col("closed_by").isNull(), "loaded_ts": opened}
        return rows.withColumns(times).withColumn("extract_id", F.col("extract_id").cast("bigint")).select(*self.target.history_columns)


def ingest_snapshot_stream(lines: DataFrame, datasets: DataFrame, root: str) -> DataFrame:
    """Merge incidence snapshot files from a stream of snapshot lines into a history that starts
    empty, and return the history once the stream is drained.

    A micro-batch merges its files into the stored versions.  A file that comes after a later-named one
    still ends up where it belongs.  Earlier lines are read only for a file that comes in several parts,
    which is merged anew as a whole; other sources aren't read or written.
    Calling again with the same ``root`` continues where the last call ended.
    """
    spark = lines.sparkSession
    parsed = loader_lines(lines, datasets.filter(F.col("shape") == INCIDENCE.name)).select(
        "source_id", "file_name", "line_no", "reason", *typed_columns(INCIDENCE, 0)
    )
    rows = BatchTable(spark, f"{root}/lines", parsed.schema)
    store = VersionStore(spark, root, INCIDENCE_TARGET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows.add(batch, batch_id)
        own = rows.read().filter(F.col("batch") == batch_id)
        known = store.known_files(F.col("batch") < batch_id)
        continued = cut_lineage(known.join(own, "file_name", "left_semi").select("file_name"), "continued")
        if not continued.isEmpty():
            own = own.unionByName(rows.read().filter(F.col("batch") < batch_id).join(continued, "file_name", "left_semi"))
        accepted = F.count_if(F.col("reason").isNotNull()) == 0
        files = own.groupBy("source_id", "file_name").agg(accepted.alias("accepted"), route_count(INCIDENCE_TARGET))
        files = files.withColumns({"run_ts": name_time("file_name"), "extract_id": F.lit(0)})
        staged = own.filter(F.col("line_no") > 1).join(files.filter("accepted").select("file_name"), "file_name", "left_semi")
        store.merge(TargetFiles(INCIDENCE_TARGET, files, staged), batch_id)

    _drain(parsed, handle, root)
    return store.history()


def streaming_snapshot_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incidence histories kept up to date from snapshot lines read as a stream; the history after
    the stream is drained.  ``root`` keeps checkpoint and state (a new folder by default)."""
    lines = table_stream(spark, data_dir, "snapshot_lines")
    datasets = read_table(spark, data_dir, "datasets")
    out = ingest_snapshot_stream(lines, datasets, root or work_path(spark, "snapshot-ingest"))
    return out.drop("loaded_ts")


def pending_monitor(events: DataFrame, root: str) -> DataFrame:
    """Per source, landed, archived and waiting snapshot files from a stream of landing events,
    in any order and with repeats.  Each micro-batch adds one row per file it mentions."""

    def flags(rows: DataFrame, raw, processed) -> DataFrame:
        return rows.groupBy("source_id", "file_name").agg(
            F.max(raw).alias("raw"), F.max(processed).alias("processed"), F.max("event_ts").alias("event_ts")
        )

    def per_file(batch: DataFrame) -> DataFrame:
        named = batch.filter(is_snapshot_name("file_name"))
        return flags(named, F.col("folder") == "raw", F.col("folder") == "processed")

    files = BatchTable(events.sparkSession, f"{root}/files", per_file(events).schema)
    _drain(events, lambda batch, batch_id: files.add(per_file(batch), batch_id), root)
    return (
        flags(files.read(), "raw", "processed")
        .groupBy("source_id")
        .agg(
            F.count_if("raw").alias("landed"),
            F.count_if("processed").alias("archived"),
            F.count_if(F.col("raw") & ~F.col("processed")).alias("waiting"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .filter(F.col("landed") > 0)
    )


def streaming_pending_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed-but-not-archived snapshot files per source, from landing events read as a stream."""
    events = table_stream(spark, data_dir, "file_events")
    return pending_monitor(events, root or work_path(spark, "pending-monitor"))


def failure_counts(log: DataFrame, root: str) -> DataFrame:
    """Load outcomes per source and day from audit rows read as a stream; rows may come late or
    out of order and none is dropped.  Spark's streaming state holds the log keys seen, so that each
    counts once; a micro-batch adds its counts per source, day, status and file."""
    fresh = log.dropDuplicates(["log_key"]).select(
        "source_id", F.to_date("loaded_ts").alias("day"), "status", "source_file"
    )

    def counted(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*fresh.columns).agg(F.count(F.lit(1)).alias("n"))

    counts = BatchTable(log.sparkSession, f"{root}/counts", counted(fresh).schema)
    _drain(fresh, lambda batch, batch_id: counts.add(counted(batch), batch_id), root)

    def total(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(0))

    return counts.read().groupBy("source_id", "day").agg(
        total("SUCCESS").alias("success"),
        total("FAILED").alias("failed"),
        total("SKIPPED").alias("skipped"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("source_file"))).alias("failing_files"),
    )


def streaming_failure_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily load outcomes per source from the audit log read as a stream."""
    log = table_stream(spark, data_dir, "load_log")
    return failure_counts(log, root or work_path(spark, "failure-counts"))
