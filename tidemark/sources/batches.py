"""Tables that grow by one folder of rows per run or micro-batch, and the loader's tables kept so."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.session import work_path
from tidemark.sources.tables import Tables
from tidemark.spec import TS, Target


class BatchTable:
    """A table with one folder of rows per batch, which a repeated batch replaces."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType([*schema.fields, StructField("batch", LongType())])
        # An empty first folder, so that there is a table to read before the first batch.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")

    def add(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class LoaderTables(Tables):
    """The input tables as the runs kept under ``root`` have left them.

    Every run adds a folder named after its extract id to each table it writes.  ``started`` lists a
    run before its first data and ``committed`` once all is written; only committed runs are seen, so
    a run that broke off changes nothing but the next id.

    Histories are kept as changes.  A run writes rows of the sources it merges only: the versions it
    closes, which no later run writes again, and the source's current versions.  ``touched`` lists these
    sources, so readers take a source's current versions from the last run that merged it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        super().__init__(spark, data_dir)
        self.root = (root or work_path(spark, "runs")).rstrip("/")
        self.started = self._table("started", f"extract_id bigint, run_ts {TS}, status string").read().drop("batch")
        for name in ("load_log", "file_events"):
            stored = getattr(self, name)
            added = self._committed(BatchTable(spark, f"{self.root}/{name}", stored.schema))
            self._made[("table", name)] = stored.unionByName(added.select(*stored.columns))

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], schema).schema)

    def _committed(self, table: BatchTable) -> DataFrame:
        commits = self._table("committed", "extract_id bigint").read().select(F.col("extract_id").alias("batch"))
        return table.read().join(commits, "batch", "left_semi")

    def add(self, name: str, rows: DataFrame, extract_id: int) -> DataFrame:
        """Write what one run adds to a table and read it back."""
        path = f"{self.root}/{name}/batch={extract_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def add_history(self, target: Target, rows: DataFrame, sources: DataFrame, extract_id: int) -> DataFrame:
        """Write the versions that one run closed, and all current ones, of the ``sources`` it merged."""
        self.add(f"touched-{target.name}", sources.select("source_id"), extract_id)
        return self.add(f"history-{target.name}", rows, extract_id)

    def history(self, target: Target) -> DataFrame:
        """The history after the last committed run.  Before the first, the incidence history is the stored
        one and the others are empty."""
        if target.name == "incidence":
            sources = self.datasets.filter(F.col("shape") == target.shape.name).select("source_id")
            before = self.incidence_history.join(sources, "source_id", "left_semi").select(*target.history_columns)
        else:
            before = target.empty_history(self.spark)
        changes = self._committed(BatchTable(self.spark, f"{self.root}/history-{target.name}", target.empty_history(self.spark).schema))
        touched = self._committed(self._table(f"touched-{target.name}", "source_id string"))
        last = touched.groupBy("source_id").agg(F.max("batch").alias("batch"))
        parts = (
            before.filter(~F.col("is_current")),
            before.filter("is_current").join(last, "source_id", "left_anti"),
            changes.filter(~F.col("is_current")),
            changes.filter("is_current").join(last, ["source_id", "batch"], "left_semi"),
        )
        return reduce(DataFrame.union, (part.select(*target.history_columns) for part in parts))
