"""Landing folder, audit log and run bookkeeping.

The landing area reports file arrivals and archivals as events, delivered at least once; the audit
log holds one row per staging load or history target of each run.  These jobs derive the inbox,
the backlog, failures, late arrivals and run summaries from them with grouped aggregations and
anti-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import is_snapshot_name, name_time, snapshot_name as name_of
from tidemark.functions import truncate_error as cut_error
from tidemark.operators.sequence import name_day, number_rows, rank_within
from tidemark.plans.common import DEFAULT_LATE_THRESHOLD_HOURS, DEFAULT_RUN_TS, ts_lit, write_table
from tidemark.sources.tables import Tables
from tidemark.spec import TS

RAW_TO_STAGING = "raw_to_staging"
STAGING_TO_ODS = "staging_to_ods"
LOG_COLUMNS = [
    "log_key",
    "extract_id",
    "step_name",
    "source_id",
    "source_file",
    "target_table",
    "status",
    "error_message",
    "loaded_ts",
]


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def landed_files(events: DataFrame) -> DataFrame:
    """Snapshot files with a 'raw' event: source_id, file_name, file_path, landed_ts."""
    raw = events.filter((F.col("folder") == "raw") & is_snapshot_name("file_name"))
    return raw.groupBy("source_id", "file_name").agg(
        F.min("file_path").alias("file_path"), F.min("event_ts").alias("landed_ts")
    )


def inbox(events: DataFrame) -> DataFrame:
    """Files in the landing folder: landed and not archived."""
    archived = events.filter(F.col("folder") == "processed").select("source_id", "file_name")
    return landed_files(events).join(archived, ["source_id", "file_name"], "left_anti")


def staging_outcomes(log: DataFrame, status: str) -> DataFrame:
    return log.filter((F.col("step_name") == RAW_TO_STAGING) & (F.col("status") == status)).select(
        "source_id", F.col("source_file").alias("file_name"), "log_key", "loaded_ts", "error_message"
    )


def pending(events: DataFrame, log: DataFrame) -> DataFrame:
    """Inbox files without a successful staging load, with their failed attempts."""
    loaded = staging_outcomes(log, "SUCCESS").select("source_id", "file_name")
    failures = staging_outcomes(log, "FAILED").groupBy("source_id", "file_name").agg(
        F.count(F.lit(1)).alias("failed_attempts")
    )
    return (
        inbox(events)
        .join(loaded, ["source_id", "file_name"], "left_anti")
        .join(failures, ["source_id", "file_name"], "left")
        .select(
            "source_id",
            "file_name",
            "landed_ts",
            F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        )
    )


def next_pending(datasets: DataFrame, events: DataFrame, log: DataFrame) -> DataFrame:
    """Per staged source the file the next run loads, or SKIPPED."""
    firsts = pending(events, log).groupBy("source_id").agg(F.min("file_name").alias("file_name"))
    staged = datasets.filter(F.col("staging_table").isNotNull()).select("source_id")
    return staged.join(firsts, "source_id", "left").select(
        "source_id",
        "file_name",
        F.when(F.col("file_name").isNotNull(), F.lit("PENDING")).otherwise(F.lit("SKIPPED")).alias("status"),
    )


def next_id(log: DataFrame) -> DataFrame:
    """One row: the id of the next run."""
    return log.agg((F.coalesce(F.max("extract_id"), F.lit(0)) + 1).cast("bigint").alias("next_extract_id"))


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files currently waiting in each source's landing folder."""
    return inbox(Tables(spark, data_dir).file_events)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed snapshots without a successful staging load; failed ones stay, with their count."""
    t = Tables(spark, data_dir)
    return pending(t.file_events, t.load_log)


def oldest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged source, the pending file with the smallest name, or SKIPPED."""
    t = Tables(spark, data_dir)
    return next_pending(t.datasets, t.file_events, t.load_log)


def next_extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of the next run: the largest logged extract id plus one (1 for an empty log)."""
    return next_id(Tables(spark, data_dir).load_log)


def failed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose loads failed: how often, when, the last error, and whether still stuck."""
    t = Tables(spark, data_dir)
    log = t.load_log
    failed = log.filter((F.col("status") == "FAILED") & F.col("source_file").isNotNull())
    report = failed.groupBy("source_id", "source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("loaded_ts").alias("first_failed"),
        F.max("loaded_ts").alias("last_failed"),
        F.max_by("error_message", "log_key").alias("last_error"),
    )
    loaded = staging_outcomes(log, "SUCCESS").select(
        "source_id", F.col("file_name").alias("source_file"), F.lit(True).alias("loaded_later")
    ).distinct()
    stuck = pending(t.file_events, log).select(
        "source_id", F.col("file_name").alias("source_file"), F.lit(True).alias("still_pending")
    )
    return (
        report.join(loaded, ["source_id", "source_file"], "left")
        .join(stuck, ["source_id", "source_file"], "left")
        .select(
            "source_id",
            "source_file",
            "attempts",
            "first_failed",
            "last_failed",
            "last_error",
            F.coalesce(F.col("loaded_later"), F.lit(False)).alias("loaded_later"),
            F.coalesce(F.col("still_pending"), F.lit(False)).alias("still_pending"),
        )
    )


def pending_backlog_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per source, how many files wait, the oldest one, and how long it has waited."""
    t = Tables(spark, data_dir)
    return (
        pending(t.file_events, t.load_log)
        .groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.min("file_name").alias("oldest_file"),
            F.min("landed_ts").alias("oldest_landed"),
            F.count_if(F.col("failed_attempts") > 0).alias("with_failures"),
        )
        .select(
            "source_id",
            "pending",
            "oldest_file",
            "oldest_landed",
            _hours_between(F.col("oldest_landed"), ts_lit(as_of)).alias("age_hours"),
            "with_failures",
        )
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, threshold_hours: float = DEFAULT_LATE_THRESHOLD_HOURS
) -> DataFrame:
    """Snapshots that landed long after their fetch time, or after a newer file of the same
    source had already been loaded."""
    t = Tables(spark, data_dir)
    landed = landed_files(t.file_events).withColumn("name_ts", name_time("file_name"))
    loads = staging_outcomes(t.load_log, "SUCCESS").select("source_id", "file_name", "loaded_ts")
    # Files and successful loads in one ordering per source, newest name first; for equal names a
    # landed file sorts before a load, so the rows before a file are loads of newer files.  The
    # ordering is cut into day buckets of the name: within a bucket a window finds the earliest
    # load of a newer file, and a window over the source's bucket minima covers later days.
    both = landed.select("source_id", "file_name", F.lit(0).alias("_kind"), F.lit(None).cast(TS).alias("loaded_ts")).unionByName(
        loads.select("source_id", "file_name", F.lit(1).alias("_kind"), "loaded_ts")
    ).withColumn("_bucket", name_day())
    newer_in_bucket = Window.partitionBy("source_id", "_bucket").orderBy(F.col("file_name").desc(), "_kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_first = both.groupBy("source_id", "_bucket").agg(F.min("loaded_ts").alias("_bucket_load"))
    later_buckets = Window.partitionBy("source_id").orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_first = bucket_first.withColumn("_later_load", F.min("_bucket_load").over(later_buckets))
    first_newer_load = (
        both.withColumn("_same_day_load", F.min("loaded_ts").over(newer_in_bucket))
        .filter(F.col("_kind") == 0)
        .join(bucket_first, ["source_id", "_bucket"])
        .withColumn("_newer_load", F.least("_same_day_load", "_later_load"))
    )
    out = landed.join(first_newer_load.select("source_id", "file_name", "_newer_load"), ["source_id", "file_name"])
    delay = _hours_between(F.col("name_ts"), F.col("landed_ts"))
    after_newer = F.coalesce(F.col("landed_ts") > F.col("_newer_load"), F.lit(False))
    return (
        out.select(
            "source_id", "file_name", "name_ts", "landed_ts", delay.alias("delay_hours"), after_newer.alias("after_newer")
        )
        .filter((F.col("delay_hours") > threshold_hours) | F.col("after_newer"))
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived files without a logged success, and logged successes never archived."""
    t = Tables(spark, data_dir)
    archived = (
        t.file_events.filter(F.col("folder") == "processed").select("source_id", "file_name").distinct()
        .withColumn("_a", F.lit(True))
    )
    logged = staging_outcomes(t.load_log, "SUCCESS").select("source_id", "file_name").distinct().withColumn(
        "_b", F.lit(True)
    )
    both = archived.join(logged, ["source_id", "file_name"], "full_outer")
    issue = F.when(F.col("_b").isNull(), F.lit("archived_not_logged")).when(
        F.col("_a").isNull(), F.lit("logged_not_archived")
    )
    return both.select("source_id", "file_name", issue.alias("issue")).filter(F.col("issue").isNotNull())


def extract_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose ids were drawn but logged nothing: gaps between consecutive logged ids.

    Ids are put in order in blocks of a million, so no task sees them all.
    """
    ids = Tables(spark, data_dir).load_log.select("extract_id").filter(F.col("extract_id").isNotNull()).distinct()
    ordered = rank_within(
        ids.withColumn("_log", F.lit(0)), "_log", ["extract_id"], F.floor(F.col("extract_id") / 1_000_000), "_rank",
        following={"extract_id": "before_id"},
    )
    missing = F.col("before_id") - F.col("extract_id") - 1
    return ordered.filter(missing > 0).select(F.col("extract_id").alias("after_id"), "before_id", missing.alias("missing"))


def load_log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: when it ran, what it touched and how it ended."""
    log = Tables(spark, data_dir).load_log
    loaded = (F.col("step_name") == RAW_TO_STAGING) & (F.col("status") == "SUCCESS")
    merged = (F.col("step_name") == STAGING_TO_ODS) & (F.col("status") == "SUCCESS")
    return (
        log.groupBy("extract_id")
        .agg(
            F.min("loaded_ts").alias("started"),
            F.max("loaded_ts").alias("ended"),
            F.count_distinct("source_id").alias("sources"),
            F.count_distinct(F.when(loaded, F.col("source_file"))).alias("files_loaded"),
            F.count_if(merged).alias("targets_merged"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        )
        .withColumn("outcome", F.when(F.col("failed") > 0, F.lit("failed")).otherwise(F.lit("ok")))
    )


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing name of each metadata fetch: source, fetch time to the second, .csv."""
    m = Tables(spark, data_dir).cube_metadata
    return m.select("source_id", "fetched_at", name_of("source_id", "fetched_at").alias("name"))


def truncate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error texts cut to their first 4,000 characters before they enter the audit log (each
    stored message doubled, joined by a line feed, to exercise the cut)."""
    log = Tables(spark, data_dir).load_log.filter(F.col("error_message").isNotNull())
    raw = F.concat_ws("\n", F.col("error_message"), F.col("error_message"))
    return log.select(
        "log_key",
        F.length(raw).alias("raw_length"),
        cut_error(raw).alias("error_message"),
        (F.length(raw) > 4000).alias("truncated"),
    )


def append_log_rows(log: DataFrame, rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """Give ``rows`` log keys after the largest existing one, in ``order``, and append them to a
    new delta folder; existing rows are never rewritten.  Returns the appended rows."""
    base = log.agg(F.coalesce(F.max("log_key"), F.lit(0)).alias("_base"))
    numbered = number_rows(rows, order, "_rank").crossJoin(F.broadcast(base))
    appended = numbered.withColumn("log_key", (F.col("_base") + F.col("_rank")).cast("bigint")).select(*LOG_COLUMNS)
    return write_table(appended, "load-log-append")


def append_with_defaults(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append a SKIPPED retry row for every failed load, by column list: loaded_ts defaults to
    ``load_ts``, error_message to NULL, log_key to the next free key.  Returns the whole table."""
    log = Tables(spark, data_dir).load_log.select(*LOG_COLUMNS)
    retries = log.filter(F.col("status") == "FAILED").select(
        "extract_id",
        "step_name",
        "source_id",
        "source_file",
        "target_table",
        F.lit("SKIPPED").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        ts_lit(load_ts).alias("loaded_ts"),
        F.col("log_key").alias("_failed_key"),
    )
    appended = append_log_rows(log, retries, ["_failed_key"])
    return log.unionByName(appended)


# Expected-result SQL (DuckDB, input tables as views) for the audit and landing reports.
_INBOX_SQL = """
WITH raw AS (
    SELECT source_id, file_name, min(file_path) AS file_path, min(event_ts) AS landed_ts
    FROM file_events
    WHERE folder = 'raw' AND (suffix(file_name, '.csv') OR suffix(file_name, '.csv.gz'))
    GROUP BY source_id, file_name
), inbox AS (
    SELECT * FROM raw r
    WHERE NOT EXISTS (SELECT 1 FROM file_events p
                      WHERE p.folder = 'processed' AND p.source_id = r.source_id AND p.file_name = r.file_name)
)"""

INBOX_SQL = _INBOX_SQL + "\nSELECT source_id, file_name, file_path, landed_ts FROM inbox"

PENDING_FILES_SQL = _INBOX_SQL + """
SELECT i.source_id, i.file_name, i.landed_ts,
       (SELECT count(*) FROM load_log l
        WHERE l.step_name = 'raw_to_staging' AND l.status = 'FAILED'
          AND l.source_id = i.source_id AND l.source_file = i.file_name)::BIGINT AS failed_attempts
FROM inbox i
WHERE NOT EXISTS (SELECT 1 FROM load_log l
                  WHERE l.step_name = 'raw_to_staging' AND l.status = 'SUCCESS'
                    AND l.source_id = i.source_id AND l.source_file = i.file_name)
"""

NEXT_PENDING_SQL = """
WITH pend AS (""" + PENDING_FILES_SQL + """)
SELECT d.source_id, min(p.file_name) AS file_name,
       CASE WHEN min(p.file_name) IS NULL THEN 'SKIPPED' ELSE 'PENDING' END AS status
FROM datasets d LEFT JOIN pend p ON p.source_id = d.source_id
WHERE d.staging_table IS NOT NULL
GROUP BY d.source_id
"""

NEXT_EXTRACT_ID_SQL = "SELECT (coalesce(max(extract_id), 0) + 1)::BIGINT AS next_extract_id FROM load_log"

EXTRACT_ID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT extract_id FROM load_log),
ordered AS (SELECT extract_id, lead(extract_id) OVER (ORDER BY extract_id) AS nxt FROM ids)
SELECT extract_id AS after_id, nxt AS before_id, (nxt - extract_id - 1)::BIGINT AS missing
FROM ordered WHERE nxt - extract_id > 1
"""

RUN_SUMMARY_SQL = """
SELECT extract_id, min(loaded_ts) AS started, max(loaded_ts) AS ended,
       count(DISTINCT source_id)::BIGINT AS sources,
       count(DISTINCT CASE WHEN step_name = 'raw_to_staging' AND status = 'SUCCESS' THEN source_file END)::BIGINT
           AS files_loaded,
       count(*) FILTER (WHERE step_name = 'staging_to_ods' AND status = 'SUCCESS')::BIGINT AS targets_merged,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'SKIPPED')::BIGINT AS skipped,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'failed' ELSE 'ok' END AS outcome
FROM load_log GROUP BY extract_id
"""

AUDIT_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT source_id, file_name FROM file_events WHERE folder = 'processed'),
b AS (SELECT DISTINCT source_id, source_file AS file_name FROM load_log
      WHERE step_name = 'raw_to_staging' AND status = 'SUCCESS')
SELECT source_id, file_name, 'archived_not_logged' AS issue FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT source_id, file_name, 'logged_not_archived' AS issue FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

SNAPSHOT_NAME_SQL = """
SELECT source_id, fetched_at, source_id || '_' || strftime(fetched_at, '%Y%m%d_%H%M%S') || '.csv' AS name
FROM cube_metadata
"""

TRUNCATE_ERROR_SQL = """
WITH e AS (SELECT log_key, error_message || chr(10) || error_message AS raw
           FROM load_log WHERE error_message IS NOT NULL)
SELECT log_key, length(raw)::INTEGER AS raw_length, substr(raw, 1, 4000) AS error_message,
       length(raw) > 4000 AS truncated
FROM e
"""

FAILED_LOAD_REPORT_SQL = """
WITH pend AS (""" + PENDING_FILES_SQL + """)
SELECT f.source_id, f.source_file, count(*)::BIGINT AS attempts, min(f.loaded_ts) AS first_failed,
       max(f.loaded_ts) AS last_failed, first(f.error_message ORDER BY f.log_key DESC) AS last_error,
       EXISTS (SELECT 1 FROM load_log s WHERE s.step_name = 'raw_to_staging' AND s.status = 'SUCCESS'
               AND s.source_id = f.source_id AND s.source_file = f.source_file) AS loaded_later,
       EXISTS (SELECT 1 FROM pend p WHERE p.source_id = f.source_id AND p.file_name = f.source_file)
           AS still_pending
FROM load_log f
WHERE f.status = 'FAILED' AND f.source_file IS NOT NULL
GROUP BY f.source_id, f.source_file
"""

PENDING_BACKLOG_AGE_SQL = """
WITH pend AS (""" + PENDING_FILES_SQL + """)
SELECT source_id, count(*)::BIGINT AS pending, min(file_name) AS oldest_file, min(landed_ts) AS oldest_landed,
       (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(min(landed_ts))) / 3600000000.0 AS age_hours,
       count(*) FILTER (WHERE failed_attempts > 0)::BIGINT AS with_failures
FROM pend GROUP BY source_id
"""

LATE_ARRIVAL_SQL = r"""
WITH landed AS (
    SELECT source_id, file_name, min(event_ts) AS landed_ts
    FROM file_events
    WHERE folder = 'raw' AND (suffix(file_name, '.csv') OR suffix(file_name, '.csv.gz'))
    GROUP BY source_id, file_name),
named AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})\.csv(\.gz)?$', 1), '%Y%m%d_%H%M%S') AS name_ts
    FROM landed),
flagged AS (
    SELECT n.*, (epoch_us(landed_ts) - epoch_us(name_ts)) / 3600000000.0 AS delay_hours,
           EXISTS (SELECT 1 FROM load_log l
                   WHERE l.step_name = 'raw_to_staging' AND l.status = 'SUCCESS'
                     AND l.source_id = n.source_id AND l.source_file > n.file_name
                     AND n.landed_ts > l.loaded_ts) AS after_newer
    FROM named n)
SELECT source_id, file_name, name_ts, landed_ts, delay_hours, after_newer
FROM flagged WHERE delay_hours > 24 OR after_newer
"""


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered source for operating the loader: its last successful staging load,
    how many files wait and since when, failed attempts among them, and how many incidence
    figures are currently withdrawn (keys whose versions are all closed)."""
    t = Tables(spark, data_dir)
    loads = staging_outcomes(t.load_log, "SUCCESS").groupBy("source_id").agg(
        F.max("loaded_ts").alias("last_loaded_ts"), F.count(F.lit(1)).alias("files_loaded")
    )
    waiting = pending(t.file_events, t.load_log).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.min("landed_ts").alias("oldest_pending_landed"),
        F.sum("failed_attempts").alias("failed_attempts"),
    )
    keys = ["source_id", "year", "diagnosis_icd10", "sex", "age_group"]
    withdrawn = (
        t.incidence_history.groupBy(*keys)
        .agg(F.count_if("is_current").alias("_live"))
        .filter(F.col("_live") == 0)
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("withdrawn_figures"))
    )
    return (
        t.datasets.select("source_id", "shape", F.col("staging_table").isNotNull().alias("staged"))
        .join(loads, "source_id", "left")
        .join(waiting, "source_id", "left")
        .join(withdrawn, "source_id", "left")
        .select(
            "source_id",
            "shape",
            "staged",
            "last_loaded_ts",
            F.coalesce(F.col("files_loaded"), F.lit(0)).cast("bigint").alias("files_loaded"),
            F.coalesce(F.col("pending_files"), F.lit(0)).cast("bigint").alias("pending_files"),
            "oldest_pending_landed",
            F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
            F.coalesce(F.col("withdrawn_figures"), F.lit(0)).cast("bigint").alias("withdrawn_figures"),
        )
    )


SOURCE_HEALTH_SQL = """
WITH pend AS (""" + PENDING_FILES_SQL + """),
loads AS (SELECT source_id, max(loaded_ts) AS last_loaded_ts, count(*) AS files_loaded FROM load_log
          WHERE step_name = 'raw_to_staging' AND status = 'SUCCESS' GROUP BY source_id),
waiting AS (SELECT source_id, count(*) AS pending_files, min(landed_ts) AS oldest_pending_landed,
                   sum(failed_attempts) AS failed_attempts FROM pend GROUP BY source_id),
gone AS (SELECT source_id, count(*) AS withdrawn_figures FROM (
            SELECT source_id FROM incidence_history GROUP BY source_id, year, diagnosis_icd10, sex, age_group
            HAVING count(*) FILTER (WHERE is_current) = 0) GROUP BY source_id)
SELECT d.source_id, d.shape, d.staging_table IS NOT NULL AS staged, l.last_loaded_ts,
       coalesce(l.files_loaded, 0)::BIGINT AS files_loaded, coalesce(w.pending_files, 0)::BIGINT AS pending_files,
       w.oldest_pending_landed, coalesce(w.failed_attempts, 0)::BIGINT AS failed_attempts,
       coalesce(g.withdrawn_figures, 0)::BIGINT AS withdrawn_figures
FROM datasets d LEFT JOIN loads l USING (source_id) LEFT JOIN waiting w USING (source_id)
LEFT JOIN gone g USING (source_id)
"""
