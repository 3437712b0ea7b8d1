"""Jobs that set two kinds of data side by side: two histories, or one release in two formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import trim_spaces, try_decimal, try_integer
from tidemark.plans.cubes import cube_cells
from tidemark.plans.replays import backfill_histories
from tidemark.session import cut_lineage
from tidemark.sources.snapshots import records
from tidemark.sources.tables import Tables

ALL_EDUCATION = "Total"


def running_totals(values: DataFrame) -> DataFrame:
    """For every year from the first to the last: how many years so far have a value, and their sum.

    ``values`` has one row per ``year`` with a ``value``.  A reference year has at most four digits, so
    this stays a small table."""
    span = values.agg(F.min("year").alias("low"), F.max("year").alias("high")).filter("low IS NOT NULL")
    years = span.select("low", "high", F.explode(F.sequence("low", "high")).alias("year"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    totals = years.join(values, "year", "left")
    return totals.select("low", "high", "year", F.count("value").over(so_far).alias("n"), F.coalesce(F.sum("value").over(so_far), F.lit(0.0)).alias("total"))


def cohort_means(cases: DataFrame, values: DataFrame) -> DataFrame:
    """``cases`` with ``known_years`` and ``father_age``: how many years from born_from to born_to have a
    value, and their mean.  A range of years is the difference of two running totals, so each case looks up
    two years, however wide its range."""
    totals = cut_lineage(running_totals(values), "totals")
    span = totals.select("low", "high").limit(1)

    def up_to(name: str) -> DataFrame:
        return totals.select(F.col("year").alias(f"_{name}"), F.col("n").alias(f"_n_{name}"), F.col("total").alias(f"_total_{name}"))

    # Years before the first have no total, and years after the last have the last one's.
    placed = cases.join(span, how="left").withColumn("_end", F.least("born_to", "high")).withColumn("_start", F.least(F.col("born_from") - 1, "high"))
    found = placed.join(up_to("end"), "_end", "left").join(up_to("start"), "_start", "left")
    zero = F.lit(0)
    known = F.coalesce("_n_end", zero) - F.coalesce("_n_start", zero)
    total = F.coalesce("_total_end", zero) - F.coalesce("_total_start", zero)
    return found.select(*cases.columns, known.cast("int").alias("known_years"), F.when(known > 0, total / known).alias("father_age"))


def birth_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currently published new cases of each age group a-b beside the mean age of fathers in the years
    when that group was born (the mean over sources and years of the published mean ages)."""
    histories = backfill_histories(Tables(spark, data_dir))
    ages = histories["average_age"].filter((F.col("educational_level") == ALL_EDUCATION) & F.col("is_current"))
    ages = ages.groupBy("year").agg(F.avg("avg_father_age").cast("double").alias("value")).filter("value IS NOT NULL")

    def age(group: int) -> Column:
        return F.regexp_extract("age_group", r"^([0-9]+)-([0-9]+)\z", group).try_cast("int")

    cases = histories["incidence"].filter("is_current").withColumn("_a", age(1)).withColumn("_b", age(2)).filter("_a <= _b")
    cases = cases.select(
        "source_id", "year", "diagnosis_icd10", "sex", "age_group", "incidence_count", (F.col("year") - F.col("_b")).alias("born_from"), (F.col("year") - F.col("_a")).alias("born_to")
    )
    return cohort_means(cases, ages)


def compare_response_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a release fetched both as CSV and as JSON-stat carries different figures, one row for each
    difference: ``differs``, ``csv_only``, ``cube_only``, or ``no_csv`` for a cube without a CSV file.

    A cube's cells and its file's records are grouped by cell, so each side is shuffled once."""
    t = Tables(spark, data_dir)
    fetched = F.regexp_extract("file_name", r"_([0-9]{8}_[0-9]{6})", 1)
    cubes = t.cube_releases.select("source_id", F.col("file_name").alias("cube"), fetched.alias("fetched"), (F.size("dim_ids") - 1).alias("n"))
    files = t.snapshot_lines.select("source_id", "file_name").distinct().withColumn("fetched", fetched)
    pairs = cut_lineage(cubes.join(files, ["source_id", "fetched"], "left").select("source_id", "cube", "n", "file_name"), "pairs")
    paired = pairs.filter("file_name IS NOT NULL")

    cube_side = cube_cells(t.cube_releases).withColumnRenamed("file_name", "cube").join(paired.select("cube").distinct(), "cube", "left_semi")
    cube_side = cube_side.select("source_id", "cube", try_integer("year", 4).cast("int").alias("year"), "labels", F.struct("value").alias("in_cube"), F.lit(None).alias("in_csv"))

    lines = records(t.snapshot_lines, t.datasets).join(paired, ["source_id", "file_name"]).filter(F.col("n_fields") == F.col("n") + 2)
    csv_side = lines.select(
        "source_id",
        "cube",
        try_integer(F.get("fields", F.col("n")), 4).cast("int").alias("year"),
        F.transform(F.slice("fields", F.lit(1), F.col("n")), trim_spaces).alias("labels"),
        F.lit(None).alias("in_cube"),
        F.struct(try_decimal(F.get("fields", F.col("n") + 1)).alias("value")).alias("in_csv"),
    )
    cells = cube_side.unionByName(csv_side).groupBy("source_id", "cube", "year", "labels").agg(F.max("in_cube").alias("in_cube"), F.collect_set("in_csv").alias("in_csv"))

    other = F.filter("in_csv", lambda v: F.col("in_cube").isNull() | ~v["value"].eqNullSafe(F.col("in_cube.value")))
    cube_only = (F.size("in_csv") == 0) & F.col("in_cube.value").isNotNull()
    nothing = F.lit(None).cast("decimal(10,1)")
    differences = cells.select("*", F.explode(F.when(cube_only, F.array(F.struct(nothing.alias("value")))).otherwise(other)).alias("found"))
    kind = F.when(cube_only, "cube_only").when(F.col("in_cube").isNull(), "csv_only").otherwise("differs")
    missing = pairs.filter("file_name IS NULL").select(
        "source_id", F.col("cube").alias("file_name"), F.lit("no_csv").alias("kind"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("array<string>").alias("labels"), nothing.alias("cube_value"), nothing.alias("csv_value")
    )
    return differences.select(
        "source_id", F.col("cube").alias("file_name"), kind.alias("kind"), "year", "labels", F.col("in_cube.value").alias("cube_value"), F.col("found.value").alias("csv_value")
    ).unionByName(missing)
