"""Record-level jobs: scanning, typing, fingerprinting, routing and checking snapshot records.

All of these are narrow maps over the stored lines plus, where a per-file verdict or a count is
needed, one partial aggregation.  None of them moves whole files into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    integer_overflow,
    record_hash as record_hash_of,
    rescale_decimal as rescale,
    trim_spaces,
    try_decimal as parse_decimal,
    try_integer as parse_integer,
)
from tidemark.operators.staging import (
    clean_rows,
    duplicate_keys,
    key_not_null,
    loader_lines,
    route_stats,
    stage,
    staged_from,
    strict_verdicts,
)
from tidemark.plans.common import (
    DEFAULT_EXTRACT_ID,
    in_file_order,
    loader_files,
    parse_together,
    sources_of_shape,
    staged_rows,
    typed_rows,
    write_table,
)
from tidemark.session import cut_lineage
from tidemark.sources.snapshots import parse_lines, records, scan_delimited
from tidemark.sources.tables import Tables
from tidemark.spec import (
    AVERAGE_AGE_TARGET,
    FATHER_AGE,
    FATHER_COUNTS_TARGET,
    INCIDENCE,
    INCIDENCE_TARGET,
    SHAPES,
)

_STAGED_INCIDENCE = [
    "file_name",
    "line_no",
    "diagnosis_icd10",
    "sex",
    "age_group",
    "year",
    "incidence_of_psychiatric_disorders",
    "record_hash",
]
_STAGED_FATHER_AGE = ["file_name", "line_no", "educational_level", "age", "year", "fathers_age", "record_hash"]


def scan_csv_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-delimited snapshot records as raw string fields."""
    t = Tables(spark, data_dir)
    return scan_delimited(t.snapshot_lines, t.datasets, ",")


def scan_csv_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-delimited snapshot records as raw string fields."""
    t = Tables(spark, data_dir)
    return scan_delimited(t.snapshot_lines, t.datasets, "|")


def scan_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semicolon-delimited snapshot records as raw string fields."""
    t = Tables(spark, data_dir)
    return scan_delimited(t.snapshot_lines, t.datasets, ";")


def _incidence_records(t: Tables) -> DataFrame:
    return records(t.snapshot_lines, sources_of_shape(t.datasets, "incidence"))


def project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence records with exactly five fields, named by position as raw strings."""
    recs = _incidence_records(Tables(spark, data_dir)).filter(F.col("n_fields") == INCIDENCE.n_fields)
    names = [*INCIDENCE.labels, "year", "measure"]
    return recs.select("file_name", "line_no", *[F.get("fields", i).alias(n) for i, n in enumerate(names)])


def stamp_lineage(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Positional incidence records stamped with the run's extract id."""
    return project_positional(spark, data_dir).withColumn("extract_id", F.lit(extract_id).cast("bigint"))


def trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label field (all fields before the year) raw and trimmed of spaces."""
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets).filter(F.col("n_fields") >= 2)
    labels = F.slice("fields", 1, F.col("n_fields") - 2)
    return recs.select("file_name", "line_no", F.posexplode(labels).alias("pos", "raw")).select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "raw", trim_spaces("raw").alias("trimmed")
    )


def try_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year field (second last) of every record parsed leniently to a 4-digit whole number."""
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets).filter(F.col("n_fields") >= 2)
    raw = F.get("fields", F.col("n_fields") - 2)
    return recs.select(
        "file_name",
        "line_no",
        raw.alias("raw"),
        parse_integer(raw, 4).alias("value"),
        integer_overflow(raw, 4).alias("overflow"),
    )


def try_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measure (last field) of one-decimal shaped records parsed leniently."""
    t = Tables(spark, data_dir)
    sources = t.datasets.filter(F.col("shape").isin("father_age", "prevalence", "rating"))
    recs = records(t.snapshot_lines, sources).filter(F.col("n_fields") >= 2)
    raw = F.get("fields", F.col("n_fields") - 1)
    return recs.select("file_name", "line_no", raw.alias("raw"), parse_decimal(raw, 10, 1).alias("value"))


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each incidence and father-age record over its shape's raw fields."""
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets.filter(F.col("shape").isin(*SHAPES)))
    n = F.when(F.col("shape") == INCIDENCE.name, record_hash_of("fields", INCIDENCE.n_fields)).otherwise(
        record_hash_of("fields", FATHER_AGE.n_fields)
    )
    return recs.select("file_name", "line_no", n.alias("record_hash"))


def load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader file, whether the all-or-nothing load accepts it."""
    t = Tables(spark, data_dir)
    return strict_verdicts(t.snapshot_lines, t.datasets)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that would abort a strict load, with the first rule it breaks."""
    t = Tables(spark, data_dir)
    return (
        loader_lines(t.snapshot_lines, t.datasets)
        .filter(F.col("reason").isNotNull())
        .select("source_id", "file_name", "line_no", "line", "reason")
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and label column, values longer than the staging column allows."""
    t = Tables(spark, data_dir)
    parts = []
    for shape in SHAPES.values():
        recs = records(t.snapshot_lines, sources_of_shape(t.datasets, shape.name)).filter(
            F.col("n_fields") == shape.n_fields
        )
        cols = F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.lit(limit).alias("limit"), F.get("fields", i).alias("value"))
                for i, (name, limit) in enumerate(zip(shape.labels, shape.label_limits))
            ]
        )
        parts.append(recs.select("file_name", F.inline(cols)))
    values = parts[0].unionByName(parts[1])
    length = F.length("value")
    return (
        values.groupBy("file_name", "column_name")
        .agg(F.count_if(length > F.col("limit")).alias("too_long"), F.max(length).alias("max_length"))
        .filter(F.col("too_long") > 0)
    )


def _staged(t: Tables, shape, extract_id):
    return stage(t.snapshot_lines, sources_of_shape(t.datasets, shape.name), shape, extract_id)


def stage_incidence(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Typed, fingerprinted staging rows of every accepted incidence file, written as the
    staging table and read back."""
    t = Tables(spark, data_dir)
    staged = write_table(in_file_order(_staged(t, INCIDENCE, extract_id)), "staging-incidence")
    return staged.select(*_STAGED_INCIDENCE, "extract_id")


def stage_father_age(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Typed, fingerprinted staging rows of every accepted father-age file, written as the
    staging table and read back."""
    t = Tables(spark, data_dir)
    staged = write_table(in_file_order(_staged(t, FATHER_AGE, extract_id)), "staging-father-age")
    return staged.select(*_STAGED_FATHER_AGE, "extract_id")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged incidence rows with a complete key, untrimmed; empty labels and NULL counts pass."""
    staged = _staged(Tables(spark, data_dir), INCIDENCE, 0)
    return staged.filter(key_not_null(INCIDENCE.labels)).select(*_STAGED_INCIDENCE)


def route_average_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged father-age rows of the mean-age pseudo group."""
    staged = _staged(Tables(spark, data_dir), FATHER_AGE, 0)
    return staged.filter(AVERAGE_AGE_TARGET.route()).select(*_STAGED_FATHER_AGE)


def route_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged father-age rows of every other age group, totals included."""
    staged = _staged(Tables(spark, data_dir), FATHER_AGE, 0)
    return staged.filter(FATHER_COUNTS_TARGET.route()).select(*_STAGED_FATHER_AGE)


def rescale_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with the one-decimal measure rounded to a whole count."""
    return route_count_rows(spark, data_dir).select(
        "file_name", "line_no", "fathers_age", rescale("fathers_age").alias("father_count")
    )


def snapshot_route_stats(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Per accepted file and history target: rows on the route and their largest extract id."""
    t = Tables(spark, data_dir)
    parse_together(t)
    parts = []
    for shape_name, targets in (("incidence", (INCIDENCE_TARGET,)), ("father_age", (AVERAGE_AGE_TARGET, FATHER_COUNTS_TARGET))):
        files = loader_files(t, shape_name).filter("accepted").select("source_id", "file_name")
        staged = staged_rows(t, shape_name).withColumn("extract_id", F.lit(extract_id).cast("bigint"))
        for target in targets:
            stats = route_stats(staged, target)
            parts.append(
                files.join(stats, ["source_id", "file_name"], "left").select(
                    "file_name",
                    F.lit(target.name).alias("target"),
                    F.coalesce(F.col("route_rows"), F.lit(0)).cast("bigint").alias("route_rows"),
                    F.col("max_extract_id").cast("bigint").alias("max_extract_id"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_array(target) -> F.Column:
    """A target's key as text: trimmed labels in field order, then the year."""
    return F.array(*[F.col(c) for c in target.key_labels], F.col("year").cast("string"))


def trim_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that collide among a file's clean rows once labels are trimmed, per target."""
    t = Tables(spark, data_dir)
    parse_together(t)
    parts = []
    for target in (INCIDENCE_TARGET, AVERAGE_AGE_TARGET, FATHER_COUNTS_TARGET):
        staged = staged_rows(t, target.shape.name)
        clean = clean_rows(staged.filter(target.route()), target)
        dups = duplicate_keys(clean, target)
        parts.append(
            dups.select(
                "source_id", "file_name", F.lit(target.name).alias("target"), key_array(target).alias("key"),
                "n_rows", "n_hashes",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def replace_staging(spark: SparkSession, data_dir: str, extract_id: int = DEFAULT_EXTRACT_ID) -> DataFrame:
    """Each incidence source's staging table after loading its accepted files in name order.

    Truncate-and-reload keeps only the last load, so the final content is the staged rows of the
    source's last accepted file.  All tables are written in one job to a new folder, which becomes
    visible only once complete.
    """
    t = Tables(spark, data_dir)
    accepted = loader_files(t, INCIDENCE.name).filter("accepted")
    last = accepted.groupBy("source_id").agg(F.max("file_name").alias("file_name"))
    staged = staged_from(typed_rows(t, INCIDENCE.name), last, INCIDENCE, extract_id)
    written = write_table(in_file_order(staged), "staging-tables")
    return written.select("source_id", *_STAGED_INCIDENCE, "extract_id")


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: records, missing cells, unparseable years and measures, padded labels."""
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets).filter(F.col("n_fields") >= 2)
    year = F.get("fields", F.col("n_fields") - 2)
    measure = F.get("fields", F.col("n_fields") - 1)
    labels = F.slice("fields", 1, F.col("n_fields") - 2)
    padded = F.exists(labels, lambda v: v.startswith(" ") | v.endswith(" "))
    return recs.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(measure == "..").alias("missing_marker"),
        F.count_if(parse_integer(year, 4).isNull() & ~integer_overflow(year, 4)).alias("bad_year"),
        F.count_if((measure != "..") & parse_decimal(measure, 10, 1).isNull()).alias("bad_measure"),
        F.count_if(padded).alias("padded"),
    )


def cube_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file as a cube: members per dimension, cells delivered, fill and missing cells."""
    t = Tables(spark, data_dir)
    parsed = parse_lines(t.snapshot_lines, t.datasets)
    header = parsed.filter(F.col("line_no") == 1).select("source_id", "file_name", F.col("n_fields").alias("width"))
    recs = (
        parsed.filter(F.col("line_no") > 1)
        .join(header.select("file_name", "width"), "file_name")
        .filter(F.col("n_fields") == F.col("width"))
        .withColumn("dims", F.transform(F.slice("fields", 1, F.col("n_fields") - 1), trim_spaces))
    )
    # Both profiles below read the distinct cells, so the lines are parsed and grouped once.
    missing = F.count_if(F.get("fields", F.col("n_fields") - 1) == "..")
    cells = recs.groupBy("file_name", "dims").agg(F.count(F.lit(1)).alias("records"), missing.alias("missing"))
    cells = cut_lineage(cells, "cells")
    per_field = (
        cells.select("file_name", F.posexplode("dims").alias("pos", "v"))
        .groupBy("file_name", "pos")
        .agg(F.count_distinct("v").alias("n"))
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "n"))).alias("per_field"))
    )
    per_file = cells.groupBy("file_name").agg(
        F.sum("records").alias("records"),
        F.count("dims").alias("distinct_cells"),
        F.sum("missing").alias("missing"),
    )
    out = header.join(per_file, "file_name", "left").join(per_field, "file_name", "left")
    width = F.greatest(F.col("width") - 1, F.lit(0))
    # Every field position of a file with records has at least one value; a file without records
    # has no members in any dimension.
    members = F.coalesce(
        F.transform("per_field", lambda s: s["n"]), F.array_repeat(F.lit(0).cast("bigint"), width)
    )
    product = F.aggregate(members, F.lit(1.0).cast("double"), lambda acc, m: acc * m)
    cells = F.coalesce(F.col("distinct_cells"), F.lit(0)).cast("bigint")
    return out.select(
        "source_id",
        "file_name",
        F.col("width").cast("int").alias("n_fields"),
        members.alias("members"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        cells.alias("distinct_cells"),
        F.when(product != 0, cells / product).alias("fill"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
    )


def missing_cell_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and year, the share of cells marked missing in the source's latest file."""
    t = Tables(spark, data_dir)
    data_files = t.snapshot_lines.filter(F.col("line_no") > 1).groupBy("source_id").agg(
        F.max("file_name").alias("file_name")
    )
    lines = t.snapshot_lines.join(data_files.select("file_name"), "file_name", "left_semi")
    recs = records(lines, t.datasets).filter(F.col("n_fields") >= 2)
    year = parse_integer(F.get("fields", F.col("n_fields") - 2), 4).cast("int")
    measure = F.get("fields", F.col("n_fields") - 1)
    return (
        recs.select("source_id", year.alias("year"), (measure == "..").alias("is_missing"))
        .filter(F.col("year").isNotNull())
        .groupBy("source_id", "year")
        .agg(F.count(F.lit(1)).alias("cells"), F.count_if("is_missing").alias("missing"))
        .withColumn("share", F.col("missing") / F.col("cells"))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, estimated distinct cells and distinct stored data lines (HyperLogLog++)."""
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets)
    cell = F.transform(F.slice("fields", 1, F.greatest(F.col("n_fields") - 1, F.lit(0))), trim_spaces)
    return recs.groupBy("source_id").agg(
        F.approx_count_distinct(F.xxhash64(cell), 0.01).cast("double").alias("est_cells"),
        F.approx_count_distinct("line", 0.01).cast("double").alias("est_lines"),
    )


def approx_label_frequencies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per label position, the ``k`` most frequent trimmed labels with their counts.

    Counts are exact (a partial aggregation per map task); the per-position top-k then uses a
    row-number limit, which Spark applies on each partition before the final shuffle, so no
    position's label list is ever gathered whole.
    """
    t = Tables(spark, data_dir)
    recs = records(t.snapshot_lines, t.datasets)
    labels = F.slice("fields", 1, F.greatest(F.col("n_fields") - 2, F.lit(0)))
    counts = (
        recs.select(F.posexplode(labels).alias("pos", "raw"))
        .select((F.col("pos") + 1).cast("int").alias("position"), trim_spaces("raw").alias("label"))
        .groupBy("position", "label")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    top = Window.partitionBy("position").orderBy(F.col("est_count").desc(), F.col("label"))
    return counts.withColumn("_rank", F.row_number().over(top)).filter(F.col("_rank") <= k).drop("_rank")


def land_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every stored snapshot as a text file in its source's landing folder under ``root``
    (a new folder in the shared work area by default), byte for byte, and list what was written.
    Files that were there before are neither changed nor listed."""
    from tidemark.session import work_path
    from tidemark.sources.landing import land_files

    t = Tables(spark, data_dir)
    target = root or work_path(spark, "landing")
    return land_files(t.snapshot_lines, target)


def scan_csv_gzip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the gzip-compressed snapshots, read them back through Spark's codec and parse them as
    the uncompressed files would be."""
    from tidemark.session import work_path
    from tidemark.sources.landing import land_files, read_landed, scan_landed

    t = Tables(spark, data_dir)
    target = root or work_path(spark, "landing-gzip")
    gz = t.snapshot_lines.filter(F.col("file_name").endswith(".csv.gz"))
    land_files(gz, target)
    if gz.isEmpty():
        return spark.createDataFrame([], "source_id string, file_name string, line_no int, fields array<string>, n_fields int")
    return scan_landed(read_landed(spark, f"{target.rstrip('/')}/raw/*/*.csv.gz").drop("path"), t.datasets)
