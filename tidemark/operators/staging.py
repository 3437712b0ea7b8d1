"""From raw records to typed, fingerprinted staging rows and to the clean rows a history merge uses.

The load is all-or-nothing per file: one bad record rejects the file.  Each line is parsed once, into a
typed row that carries the first rule it breaks.  The verdict on a file is an aggregate of these rows
(partial aggregation on the map side, so a huge file never lands in one task), joined back by file name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import record_hash, trim_spaces
from tidemark.functions.parsing import integer_parts, is_number, number_value
from tidemark.session import cut_lineage
from tidemark.sources.snapshots import parse_lines, with_computed
from tidemark.spec import SHAPES, Shape, Target

# Reasons a record breaks the strict load, in the order they are tested.
REJECT_REASONS = ("field_count", "year_overflow", "count_overflow", "label_too_long")


def _field(i: int | Column) -> Column:
    return F.get(F.col("fields"), i)


def _by_shape(value_of) -> Column:
    """A column whose value depends on the record's shape (NULL for shapes without a loader)."""
    expr = None
    for shape in SHAPES.values():
        branch = value_of(shape)
        expr = F.when(F.col("shape") == shape.name, branch) if expr is None else expr.when(
            F.col("shape") == shape.name, branch
        )
    return expr


def with_numbers(records: DataFrame, year: Column | None = None, measure: Column | None = None) -> DataFrame:
    """Records with their year and measure (by default those of the loader shapes) recognised and converted once:
    ``_year_ok``/``_year_num`` (rounded whole number) and ``_meas_ok``/``_meas_num`` (rounded
    whole number) and ``_meas_dec`` (one decimal)."""
    year = _field(_by_shape(lambda s: F.lit(s.year_index))) if year is None else year
    measure = _field(_by_shape(lambda s: F.lit(s.measure_index))) if measure is None else measure
    return (
        records.withColumn("_year_ok", is_number(year))
        .withColumn("_year_num", F.when(F.col("_year_ok"), number_value(year, "decimal(38,0)")))
        .withColumn("_meas_ok", is_number(measure))
        .withColumn("_meas_num", F.when(F.col("_meas_ok"), number_value(measure, "decimal(38,0)")))
        .withColumn("_meas_dec", F.when(F.col("_meas_ok"), number_value(measure, "decimal(10,1)")))
    )


def _year(shape: Shape) -> tuple[Column, Column]:
    return integer_parts(F.col("_year_ok"), F.col("_year_num"), shape.year_digits)


def _count(shape: Shape) -> tuple[Column, Column]:
    return integer_parts(F.col("_meas_ok"), F.col("_meas_num"), shape.count_digits)


def reject_reason(shape: Shape) -> Column:
    """The first strict-load rule a record of ``shape`` breaks, or NULL (needs :func:`with_numbers`)."""
    count_overflow = _count(shape)[1] if shape.count_digits else F.lit(False)
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(_field(i)) > n, F.lit(False)) for i, n in enumerate(shape.label_limits)],
    )
    rules = dict(zip(REJECT_REASONS, (F.col("n_fields") != shape.n_fields, _year(shape)[1], count_overflow, too_long)))
    reason = None
    for name, broken in rules.items():
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason


def loader_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parsed lines of the files whose shape has a loader, with each record's reject reason."""
    shaped = datasets.filter(F.col("shape").isin(*SHAPES))
    parsed = with_numbers(parse_lines(lines, shaped))
    reason = F.when(F.col("line_no") > 1, _by_shape(reject_reason))
    return with_computed(parsed, "reason", reason)


def route_count(target: Target) -> Column:
    """How many of a group's typed lines are records on the target's route."""
    return F.count_if((F.col("line_no") > 1) & target.route()).alias(f"{target.name}_rows")


def verdicts(judged: DataFrame, *targets: Target) -> DataFrame:
    """One row per file of lines with a reject reason: source_id, file_name, accepted, data_rows, bad_rows and,
    for each of ``targets`` that typed lines are counted for, its :func:`route_count`."""
    return (
        judged.groupBy("source_id", "file_name")
        .agg(
            F.count_if(F.col("line_no") > 1).alias("data_rows"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
            *(route_count(target) for target in targets),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
        .select("source_id", "file_name", "accepted", "data_rows", "bad_rows", *(f"{target.name}_rows" for target in targets))
    )


def strict_verdicts(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per loader file: source_id, file_name, accepted, data_rows, bad_rows."""
    return verdicts(loader_lines(lines, datasets))


def typed_columns(shape: Shape, extract_id: Column | int) -> list[Column]:
    """Positional naming, lenient typing and fingerprint of a record of ``shape``."""
    labels = [_field(i).alias(name) for i, name in enumerate(shape.labels)]
    year = _year(shape)[0].cast("int").alias("year")
    if shape.count_digits:
        measure = _count(shape)[0]
    else:
        measure = F.col("_meas_dec")
    eid = extract_id if isinstance(extract_id, Column) else F.lit(extract_id)
    return [
        *labels,
        year,
        measure.cast(shape.measure_type).alias(shape.measure),
        record_hash("fields", shape.n_fields).alias("record_hash"),
        eid.cast("bigint").alias("extract_id"),
    ]


def typed_lines(lines: DataFrame, datasets: DataFrame, *shapes: Shape) -> DataFrame:
    """Every line of the files of ``shapes``, parsed once: source_id, file_name, line_no, shape, reason and
    the staging columns of each shape, which are NULL in lines of other shapes."""
    columns: dict[str, Column] = {}
    for shape in shapes:
        names = [*shape.labels, "year", shape.measure, "record_hash"]
        for name, value in zip(names, typed_columns(shape, 0)):
            own = F.col("shape") == shape.name
            columns[name] = columns[name].when(own, value) if name in columns else F.when(own, value)
    parsed = loader_lines(lines, datasets.filter(F.col("shape").isin(*(shape.name for shape in shapes))))
    return parsed.select("source_id", "file_name", "line_no", "shape", "reason", *(c.alias(name) for name, c in columns.items()))


def staged_from(typed: DataFrame, accepted: DataFrame, shape: Shape, extract_id: Column | int = 0) -> DataFrame:
    """Staging rows of the ``accepted`` files: source_id, file_name, line_no, the labels untrimmed, year,
    measure, record_hash, extract_id."""
    records = typed.filter((F.col("line_no") > 1) & (F.col("shape") == shape.name))
    eid = extract_id if isinstance(extract_id, Column) else F.lit(extract_id)
    return records.join(accepted.select("file_name"), "file_name", "left_semi").select(
        "source_id", "file_name", "line_no", *shape.labels, "year", shape.measure, "record_hash", eid.cast("bigint").alias("extract_id")
    )


def stage(lines: DataFrame, datasets: DataFrame, shape: Shape, extract_id: Column | int = 0) -> DataFrame:
    """Staging rows of every file of ``shape`` that the strict load accepts, see :func:`staged_from`."""
    typed = cut_lineage(typed_lines(lines, datasets, shape), "typed")
    return staged_from(typed, verdicts(typed).filter("accepted"), shape, extract_id)


def key_not_null(labels: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["year", *labels]])


def route_rows(staged: DataFrame, target: Target) -> DataFrame:
    """Staged rows on the target's route (before NULL keys are dropped)."""
    return staged.filter(target.route())


def clean_rows(routed: DataFrame, target: Target) -> DataFrame:
    """Route rows with a complete key, labels trimmed of spaces and the measure typed for the
    history: source_id, file_name, line_no, key columns, measure, record_hash, extract_id."""
    keep = [c for c in ("source_id", "file_name", "line_no", "extract_id") if c in routed.columns]
    measure = target.measure_expr(F.col(target.shape.measure)).cast(target.measure_type)
    return routed.filter(key_not_null(target.key_labels)).select(
        *keep,
        "year",
        *[trim_spaces(c).alias(c) for c in target.key_labels],
        measure.alias(target.measure),
        "record_hash",
    )


def route_stats(staged: DataFrame, target: Target) -> DataFrame:
    """Per file: route_rows (before NULL keys are dropped) and max_extract_id (NULL when empty).

    Files with no route rows are included when ``staged`` carries them; callers that need every
    file (header-only ones too) join this to their file list and treat missing counts as 0.
    """
    on_route = target.route()
    return staged.groupBy("source_id", "file_name").agg(
        F.count_if(on_route).alias("route_rows"),
        F.max(F.when(on_route, F.col("extract_id"))).alias("max_extract_id"),
    )


def repeated_hashes(rows: DataFrame, columns: list[str], *further: Column) -> DataFrame:
    """The 64-bit hashes (``_hash``) that several rows share in ``columns``, and in ``further`` numbers if given.

    Rows that are equal there are among those with such a hash.  Only hashes move between tasks, and the
    few repeated ones are written, so that Spark knows their size and needn't move the rows to find theirs."""
    hashes = rows.groupBy(F.xxhash64(*columns).alias("_hash"), *further).agg(F.count(F.lit(1)).alias("_n"))
    return cut_lineage(hashes.filter("_n > 1").drop("_n"), "repeated")


def duplicate_keys(clean: DataFrame, target: Target) -> DataFrame:
    """Keys that occur more than once among the clean rows of one file: source_id, file_name,
    key columns, n_rows, n_hashes."""
    keys = ["source_id", "file_name", *target.key_columns[1:]]
    file_hash = F.xxhash64("file_name")
    repeated = repeated_hashes(clean, keys, file_hash.alias("_file"))
    # Few files repeat a key.  The rows of the others are passed over before their keys are hashed again.
    within = clean.join(repeated.select("_file"), file_hash == F.col("_file"), "left_semi")
    suspects = within.withColumn("_hash", F.xxhash64(*keys)).join(repeated, "_hash", "left_semi")
    return (
        suspects.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_hash").alias("n_hashes"))
        .filter(F.col("n_rows") > 1)
    )


def files_with_duplicates(clean: DataFrame, target: Target) -> DataFrame:
    """source_id, file_name of files that hold two clean rows with one key."""
    return duplicate_keys(clean, target).select("source_id", "file_name").distinct()
