"""Reading the input tables.

Every input is a Parquet table named after its content under one data folder.  Reads are lazy and
select columns late, so Catalyst prunes the scan to the columns a job uses and pushes its filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a loader run reads.
INPUT_TABLES = (
    "datasets",
    "snapshot_lines",
    "file_events",
    "load_log",
    "incidence_history",
    "cube_metadata",
    "cube_releases",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._made: dict = {}

    def once(self, key, make):
        """The result of ``make()`` for ``key``, built once per Tables object, so a job that needs
        the same intermediate table twice (say, the staged rows of a shape feeding two history
        targets) computes it once."""
        if key not in self._made:
            self._made[key] = make()
        return self._made[key]

    def put(self, name: str, rows: DataFrame) -> None:
        """Use ``rows`` instead of a stored table."""
        self._made[("table", name)] = rows

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return self.once(("table", name), lambda: read_table(self.spark, self.data_dir, name))
