"""Merging snapshots in any order gives the history of merging them in name order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.functions import name_time
from tidemark.operators.insertion import insert_snapshots, version_columns
from tidemark.operators.replay import replay
from tidemark.session import cut_lineage
from tidemark.spec import AVERAGE_AGE_TARGET as TARGET


def test_any_order_gives_the_history_in_name_order(spark):
    """Every source is a trial of its own with made-up figures: its files come in a random order, some
    together, and every third source sends one file again with other figures, or none that merge."""
    rng = random.Random(5)
    files, cells = [], []
    for source in (f"S{i:02}" for i in range(60)):
        names = [f"{source}_2020010{day}_000000.csv" for day in range(1, 7)]
        batches = [(rng.randrange(4), name) for name in names]
        if int(source[1:]) % 3 == 0:
            batches.append((4, rng.choice(names)))
        for batch, name in batches:
            merges = rng.random() < 0.85
            files.append((source, name, batch, merges))
            if merges:
                for label in rng.sample("abcd", rng.randrange(5)):
                    cells.append((source, name, batch, 2019, label, rng.choice("xy")))
    files = spark.createDataFrame(files, "source_id string, file_name string, batch int, merges boolean")
    cells = spark.createDataFrame(cells, "source_id string, file_name string, batch int, year int, educational_level string, record_hash string")
    cells = cells.withColumn(TARGET.measure, F.ascii("record_hash").cast("decimal(10,1)"))

    def as_last_sent(batch):
        last = files.filter(F.col("batch") <= batch).groupBy("source_id", "file_name").agg(F.max("batch").alias("batch"))
        return files.join(last, ["source_id", "file_name", "batch"])

    names = F.lit("").alias("first_file"), F.lit("").alias("closed_by")
    versions = TARGET.empty_history(spark).select("*", *names).select(*version_columns(TARGET))
    for batch in range(5):
        fresh = F.col("batch") == batch
        known = as_last_sent(batch).withColumn("fresh", fresh)
        sources = known.filter("fresh").select("source_id").distinct()
        merged = insert_snapshots(versions, cells.filter(fresh), known.join(sources, "source_id", "left_semi"), TARGET)
        versions = cut_lineage(versions.join(sources, "source_id", "left_anti").unionByName(merged))

    final = as_last_sent(4)
    merging = final.filter("merges").select("source_id", "file_name", name_time("file_name").alias("run_ts"), F.lit(0).alias("extract_id"))
    want = replay(cells.join(final, ["source_id", "file_name", "batch"], "left_semi"), merging, TARGET)
    columns = [*TARGET.key_columns, TARGET.measure, "record_hash"]
    found = versions.select(*columns, name_time("first_file"), name_time("closed_by")).collect()
    assert len(found) > 300
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, want.select(*columns, "valid_from", "valid_to").collect()), key=repr)
