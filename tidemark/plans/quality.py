"""Reports over a stored type-2 history: lifecycles, withdrawals, compaction, rule breaches and
year-over-year change of the current figures.  Each groups or windows by the business key, so the
work spreads over keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import Tables
from tidemark.spec import TS

KEY = ["source_id", "year", "diagnosis_icd10", "sex", "age_group"]
_SERIES = ["source_id", "diagnosis_icd10", "sex", "age_group"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).incidence_history


def key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per figure: first validity, last validity, versions, withdrawals that came back, liveness."""
    h = _history(spark, data_dir).distinct()
    in_order = Window.partitionBy(*KEY).orderBy("valid_from", "valid_to")
    gap = F.coalesce(F.col("valid_from") > F.lag("valid_to").over(in_order), F.lit(False))
    h = h.withColumn("_gap", gap)
    return h.groupBy(*KEY).agg(
        F.min("valid_from").alias("first_valid_from"),
        F.when(F.count_if("is_current") > 0, F.lit(None).cast(TS)).otherwise(F.max("valid_to")).alias("last_valid_to"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if("_gap").alias("n_gaps"),
        (F.count_if("is_current") > 0).alias("is_live"),
    )


def withdrawn_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures once published and now withdrawn: keys with no current version."""
    h = _history(spark, data_dir)
    last = F.struct(F.col("valid_from"), F.col("valid_to"))
    return (
        h.groupBy(*KEY)
        .agg(
            F.count_if("is_current").alias("_live"),
            F.max_by("incidence_count", last).alias("last_value"),
            F.max("valid_to").alias("withdrawn_at"),
        )
        .filter(F.col("_live") == 0)
        .drop("_live")
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions with the same count (raw-formatting-only changes) merged into one."""
    h = _history(spark, data_dir).distinct().filter(
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))
    )
    in_order = Window.partitionBy(*KEY).orderBy("valid_from", "valid_to")
    joins_previous = (F.lag("valid_to").over(in_order) == F.col("valid_from")) & F.lag("incidence_count").over(
        in_order
    ).eqNullSafe(F.col("incidence_count"))
    h = h.withColumn("_new_run", F.when(F.coalesce(joins_previous, F.lit(False)), 0).otherwise(1))
    h = h.withColumn("_run", F.sum("_new_run").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.struct("valid_from", "valid_to")
    return h.groupBy(*KEY, "_run").agg(
        F.min_by("incidence_count", last).alias("incidence_count"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", last).alias("valid_to"),
        F.max_by("is_current", last).alias("is_current"),
        F.count(F.lit(1)).alias("n_versions"),
    ).drop("_run")


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the rules every type-2 history keeps, one row per breaching row or key."""
    h = _history(spark, data_dir)
    cols = ["rule", *KEY, "valid_from", "n"]
    mismatch = h.filter(
        (F.col("is_current") & F.col("valid_to").isNotNull()) | (~F.col("is_current") & F.col("valid_to").isNull())
    ).select(F.lit("flag_mismatch").alias("rule"), *KEY, "valid_from", F.lit(1).cast("bigint").alias("n"))
    negative = h.filter(F.col("valid_to") < F.col("valid_from")).select(
        F.lit("negative_interval").alias("rule"), *KEY, "valid_from", F.lit(1).cast("bigint").alias("n")
    )
    many = (
        h.groupBy(*KEY)
        .agg(F.count_if("is_current").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("many_current").alias("rule"), *KEY, F.lit(None).cast(TS).alias("valid_from"), "n")
    )
    # Intervals [valid_from, valid_to) that hold at least one instant, in start order: a row
    # overlaps an earlier one when it starts before the latest end seen so far, and a later one
    # when the next row starts before its own end.
    spans = h.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31 23:59:59").cast(TS))
    in_order = Window.partitionBy(*KEY).orderBy("valid_from", end)
    earlier_end = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("valid_from").over(in_order)
    involved = F.coalesce(F.col("valid_from") < earlier_end, F.lit(False)) | F.coalesce(next_start < end, F.lit(False))
    overlap = (
        spans.withColumn("_involved", involved)
        .groupBy(*KEY)
        .agg(F.count_if("_involved").alias("n"))
        .filter(F.col("n") > 0)
        .select(F.lit("overlap").alias("rule"), *KEY, F.lit(None).cast(TS).alias("valid_from"), "n")
    )
    return mismatch.select(*cols).unionByName(negative.select(*cols)).unionByName(many.select(*cols)).unionByName(
        overlap.select(*cols)
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each current incidence series from one reference year to the next."""
    h = _history(spark, data_dir).filter("is_current").distinct()
    single = h.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).drop("_n")
    cur = h.join(single, KEY, "left_semi").filter(F.col("incidence_count").isNotNull())
    this = cur.select(*_SERIES, "year", F.col("incidence_count").alias("count"))
    prev = cur.select(*_SERIES, (F.col("year") + 1).alias("year"), F.col("incidence_count").alias("previous_count"))
    joined = this.join(prev, [*_SERIES, "year"])
    change = F.col("count") - F.col("previous_count")
    return joined.select(
        *_SERIES,
        "year",
        "count",
        "previous_count",
        change.alias("change"),
        F.when(F.col("previous_count") != 0, 100.0 * change / F.col("previous_count")).alias("change_pct"),
    )


# Expected-result SQL (DuckDB, input tables as views) for the history reports.
KEY_LIFECYCLE_SQL = """
WITH h AS (SELECT DISTINCT * FROM incidence_history),
g AS (SELECT *, lag(valid_to) OVER (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group
                                     ORDER BY valid_from ASC NULLS FIRST, valid_to ASC NULLS FIRST) AS prev_to
      FROM h)
SELECT source_id, year, diagnosis_icd10, sex, age_group, min(valid_from) AS first_valid_from,
       CASE WHEN bool_or(is_current) THEN NULL ELSE max(valid_to) END AS last_valid_to,
       count(*)::BIGINT AS n_versions,
       count(*) FILTER (WHERE valid_from > prev_to)::BIGINT AS n_gaps,
       bool_or(is_current) AS is_live
FROM g GROUP BY source_id, year, diagnosis_icd10, sex, age_group
"""

WITHDRAWN_FIGURES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group
                                 ORDER BY valid_from DESC NULLS LAST, valid_to DESC NULLS LAST) AS rn,
           max(valid_to) OVER (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group) AS withdrawn_at,
           bool_or(is_current) OVER (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group) AS live
    FROM incidence_history)
SELECT source_id, year, diagnosis_icd10, sex, age_group, incidence_count AS last_value, withdrawn_at
FROM ranked WHERE rn = 1 AND NOT live
"""

YEAR_OVER_YEAR_SQL = """
WITH cur AS (SELECT DISTINCT * FROM incidence_history WHERE is_current),
single AS (SELECT * FROM cur WHERE (source_id, year, diagnosis_icd10, sex, age_group) IN (
             SELECT (source_id, year, diagnosis_icd10, sex, age_group) FROM cur
             GROUP BY source_id, year, diagnosis_icd10, sex, age_group HAVING count(*) = 1)
           AND incidence_count IS NOT NULL)
SELECT a.source_id, a.diagnosis_icd10, a.sex, a.age_group, a.year, a.incidence_count AS count,
       b.incidence_count AS previous_count, a.incidence_count - b.incidence_count AS change,
       CASE WHEN b.incidence_count <> 0
            THEN 100.0 * (a.incidence_count - b.incidence_count) / b.incidence_count END AS change_pct
FROM single a JOIN single b
  ON a.source_id = b.source_id AND a.diagnosis_icd10 = b.diagnosis_icd10 AND a.sex = b.sex
 AND a.age_group = b.age_group AND b.year = a.year - 1
"""

HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM incidence_history),
spans AS (SELECT * FROM h WHERE valid_to IS NULL OR valid_to > valid_from),
involved AS (
    SELECT DISTINCT a.rid, a.source_id, a.year, a.diagnosis_icd10, a.sex, a.age_group
    FROM spans a JOIN spans b
      ON a.source_id = b.source_id AND a.year = b.year AND a.diagnosis_icd10 = b.diagnosis_icd10
     AND a.sex = b.sex AND a.age_group = b.age_group AND a.rid <> b.rid
     AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31 23:59:59')
     AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31 23:59:59'))
SELECT 'flag_mismatch' AS rule, source_id, year, diagnosis_icd10, sex, age_group, valid_from, 1::BIGINT AS n
FROM h WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL)
UNION ALL
SELECT 'negative_interval', source_id, year, diagnosis_icd10, sex, age_group, valid_from, 1::BIGINT
FROM h WHERE valid_to < valid_from
UNION ALL
SELECT 'many_current', source_id, year, diagnosis_icd10, sex, age_group, NULL::TIMESTAMP,
       count(*) FILTER (WHERE is_current)::BIGINT
FROM h GROUP BY source_id, year, diagnosis_icd10, sex, age_group
HAVING count(*) FILTER (WHERE is_current) > 1
UNION ALL
SELECT 'overlap', source_id, year, diagnosis_icd10, sex, age_group, NULL::TIMESTAMP, count(*)::BIGINT
FROM involved GROUP BY source_id, year, diagnosis_icd10, sex, age_group
"""

HISTORY_COMPACTION_SQL = """
WITH h AS (SELECT DISTINCT * FROM incidence_history WHERE valid_to IS NULL OR valid_to >= valid_from),
o AS (
    SELECT *, lag(valid_to) OVER w AS prev_to, lag(incidence_count) OVER w AS prev_count,
           row_number() OVER w AS pos
    FROM h
    WINDOW w AS (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group
                 ORDER BY valid_from ASC NULLS FIRST, valid_to ASC NULLS FIRST)),
r AS (
    SELECT *, sum(CASE WHEN prev_to = valid_from AND prev_count IS NOT DISTINCT FROM incidence_count
                       THEN 0 ELSE 1 END)
              OVER (PARTITION BY source_id, year, diagnosis_icd10, sex, age_group ORDER BY pos
                    ROWS UNBOUNDED PRECEDING) AS run
    FROM o)
SELECT source_id, year, diagnosis_icd10, sex, age_group, first(incidence_count ORDER BY pos) AS incidence_count,
       min(valid_from) AS valid_from, last(valid_to ORDER BY pos) AS valid_to,
       last(is_current ORDER BY pos) AS is_current, count(*)::BIGINT AS n_versions
FROM r GROUP BY source_id, year, diagnosis_icd10, sex, age_group, run
"""
