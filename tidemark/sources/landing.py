"""Landing snapshots as files and reading landed files back.

Snapshots are written through ``snapshot_files``, a sink for Spark's DataFrame writer.  Each task streams
its files out one at a time through Arrow's filesystem layer (local disk, HDFS or object stores alike),
so memory stays bounded however large a file is.  The files wait in a folder of the run's own, and a task
reports them in its commit message.  Only files of committed tasks are then moved into place, so a
repeated task leaves nothing twice and loses nothing, and a file that was there before is never touched.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tidemark.functions import clean_line, split_fields
from tidemark.session import cut_lineage

# The functions below run on executors; ship them with the job so that workers need only
# pyspark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _filesystem(root: str):
    from pyarrow import fs

    if root.startswith("file:"):
        local = root[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if "://" in root:
        # Spark's names for S3 addresses; Arrow knows them as s3.
        return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))
    return fs.LocalFileSystem(), root


def _check_shared(spark: SparkSession, root: str) -> None:
    if ":/" not in root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{root} has no scheme: on a cluster every executor would write it to its own disk")


LISTED_SCHEMA = "source_id string, file_name string, waiting string, n_lines bigint, n_bytes bigint"


@dataclass
class Listed(WriterCommitMessage):
    """Where a task has listed the files it wrote; None if it wrote none."""

    listing: str | None


class SnapshotFiles(DataSource):
    """The sink ``snapshot_files`` for rows (source_id, file_name, data), ordered by file within each task.

    Option ``run`` names the run's folder under the path.  With option ``compress``, files named .gz
    are gzip-compressed.  :func:`land` moves the files into place."""

    @classmethod
    def name(cls) -> str:
        return "snapshot_files"

    def writer(self, schema, overwrite: bool) -> FileWriter:
        return FileWriter(f"{self.options['path'].rstrip('/')}/{self.options['run']}", self.options.get("compress") == "true")


class FileWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, compress: bool):
        self.folder = folder
        self.compress = compress

    def write(self, batches: Iterator) -> Listed:
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, folder = _filesystem(self.folder)
        written, stream = [], None
        for batch in batches:
            for source, name, data in zip(*(batch.column(c).to_pylist() for c in ("source_id", "file_name", "data"))):
                if not written or written[-1]["file_name"] != name or written[-1]["source_id"] != source:
                    if stream:
                        stream.close()
                    waiting = f"files/{uuid.uuid4().hex}"
                    filesystem.create_dir(f"{folder}/files", recursive=True)
                    packed = "gzip" if self.compress and name.endswith(".gz") else None
                    stream = filesystem.open_output_stream(f"{folder}/{waiting}", compression=packed)
                    written.append({"source_id": source, "file_name": name, "waiting": waiting, "n_lines": 0, "n_bytes": 0})
                stream.write(data)
                written[-1]["n_lines"] += data.count(b"\n")
                written[-1]["n_bytes"] += len(data)
        if not written:
            return Listed(None)
        stream.close()
        listing = f"{uuid.uuid4().hex}.parquet"
        filesystem.create_dir(f"{folder}/tasks", recursive=True)
        pq.write_table(pa.Table.from_pylist(written), f"{folder}/tasks/{listing}", filesystem=filesystem)
        return Listed(listing)

    def commit(self, messages: list) -> None:
        filesystem, folder = _filesystem(self.folder)
        filesystem.create_dir(f"{folder}/committed", recursive=True)
        for message in messages:
            if message and message.listing:
                filesystem.move(f"{folder}/tasks/{message.listing}", f"{folder}/committed/{message.listing}")

    def abort(self, messages: list) -> None:
        """Nothing was moved into place, and nobody reads the run's folder."""


def _mover(root: str, source: str, target: str):
    """A function for ``mapInArrow`` that moves each row's file under ``root`` and keeps the rows whose file
    it moved.  ``source`` and ``target`` are paths with column names in braces.  An existing file is never
    overwritten; a file that an earlier attempt of the task has moved counts as moved."""

    def run(batches):
        import pyarrow as pa
        from pyarrow import fs

        filesystem, base = _filesystem(root)

        def there(path: str) -> bool:
            return filesystem.get_file_info(path).type != fs.FileType.NotFound

        def move(row: dict) -> bool:
            old, new = (f"{base.rstrip('/')}/{path.format(**row)}" for path in (source, target))
            if there(old):
                if there(new):
                    return False
                filesystem.create_dir(new.rpartition("/")[0], recursive=True)
                filesystem.move(old, new)
            return True

        for batch in batches:
            yield pa.RecordBatch.from_pylist([row for row in batch.to_pylist() if move(row)], schema=batch.schema)

    return run


def land(rows: DataFrame, root: str, data: Column, order: list[str], compress: bool) -> DataFrame:
    """Write each snapshot's pieces of ``data``, in ``order``, as <root>/raw/<source_id>/<file_name>.

    Returns one row for each file that this call wrote: source_id, file_name, path, n_lines, n_bytes."""
    spark, root = rows.sparkSession, root.rstrip("/")
    _check_shared(spark, root)
    spark.dataSource.register(SnapshotFiles)
    run = f"_landing-{uuid.uuid4().hex}"
    dealt = rows.repartition("file_name").sortWithinPartitions("source_id", "file_name", *order)
    pieces = dealt.select("source_id", "file_name", data.alias("data"))
    pieces.write.format("snapshot_files").mode("append").options(run=run, compress=compress).save(root)
    listed = spark.read.schema(LISTED_SCHEMA).parquet(f"{root}/{run}/committed")
    # Written, so that files are moved once whatever is done with the list.
    moved = cut_lineage(listed.mapInArrow(_mover(root, f"{run}/{{waiting}}", "raw/{source_id}/{file_name}"), LISTED_SCHEMA), "landed")
    # The run's own folder now holds only lists and copies of files that were there before.
    filesystem, base = _filesystem(root)
    filesystem.delete_dir(f"{base.rstrip('/')}/{run}")
    path = F.concat(F.lit(f"{root}/raw/"), "source_id", F.lit("/"), "file_name")
    return moved.select("source_id", "file_name", path.alias("path"), "n_lines", "n_bytes")


def land_files(lines: DataFrame, root: str) -> DataFrame:
    """Write every snapshot in ``lines`` as a text file: its lines in line_no order, each followed by a
    line feed, UTF-8, gzip-compressed for .csv.gz names.  See :func:`land`; n_bytes is uncompressed."""
    return land(lines, root, F.concat("line", F.lit("\n")).cast("binary"), ["line_no"], compress=True)


def land_responses(responses: DataFrame, root: str) -> DataFrame:
    """Write fetched responses (source_id, file_name, content) unchanged, for :func:`read_landed` to read.
    See :func:`land`."""
    return land(responses, root, F.col("content"), [], compress=False)


def archive_files(files: DataFrame, root: str) -> DataFrame:
    """Move landed files (source_id, file_name) from the raw to the processed folder and list them."""
    moved = files.select("source_id", "file_name").mapInArrow(
        _mover(root, "raw/{source_id}/{file_name}", "processed/{source_id}/{file_name}"), "source_id string, file_name string"
    )
    return cut_lineage(moved, "archived")


def read_landed(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed text files read back line by line: path, source_id, file_name, line_no, line.

    Line numbers follow the read order within each file (a compressed file is read whole by one
    task, in order).
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    with_pos = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos")
    )
    in_file = Window.partitionBy("path").orderBy("_pos")
    return with_pos.select(
        "path",
        F.element_at(F.split("path", "/"), -2).alias("source_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.row_number().over(in_file).cast("int").alias("line_no"),
        "line",
    )


def scan_landed(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse landed lines as snapshot records with the source's delimiter (header skipped)."""
    registry = datasets.select("source_id", "delimiter")
    return (
        lines.filter(F.col("line_no") > 1)
        .join(registry, "source_id")
        .withColumn("fields", split_fields(clean_line("line", "line_no"), F.col("delimiter")))
        .select("source_id", "file_name", "line_no", "fields", F.size("fields").alias("n_fields"))
    )
