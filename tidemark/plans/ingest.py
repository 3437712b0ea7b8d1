"""Scheduled ingest runs: pick pending snapshots, stage them, merge them into every history target,
archive them and log each step.

A run's outcome per source and step (staged or rejected, merged or failed on a duplicate key) is
computed for all sources at once as a DataFrame of events.  The rule that the first failure ends
the run, or a source's catch-up, is a comparison with the first failing position, found with one
aggregate; the writes that follow use only the events that survive it.  A run starts from what earlier
runs have committed under the same root, and adds a folder of rows to each table it changes.  They are
seen once the run is committed, so a crashed run leaves everything as it was.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import name_time, truncate_error
from tidemark.operators.history import merge_snapshot
from tidemark.operators.replay import replay
from tidemark.operators.staging import clean_rows, files_with_duplicates, route_stats, staged_from, typed_lines, verdicts
from tidemark.plans.audit import LOG_COLUMNS, RAW_TO_STAGING, STAGING_TO_ODS, append_log_rows, pending
from tidemark.plans.common import DEFAULT_RUN_TS, in_file_order, lines_of, sources_of_shape, ts_lit, write_table
from tidemark.operators.sequence import name_day, rank_within
from tidemark.session import cut_lineage, work_path
from tidemark.sources.batches import LoaderTables
from tidemark.sources.tables import Tables
from tidemark.spec import SHAPE_TARGETS, SHAPES, TARGETS, TS

# History target tables are named <schema>.<source>_HISTORY_<TARGET>.
_TARGET_SUFFIXES = {
    "_HISTORY_INCIDENCE": "incidence",
    "_HISTORY_AVERAGE_AGE": "average_age",
    "_HISTORY_FATHER_COUNTS": "father_counts",
}


def _target_name(table: Column) -> Column:
    expr = F.lit(None).cast("string")
    for suffix, name in _TARGET_SUFFIXES.items():
        expr = F.when(F.upper(table).endswith(suffix), F.lit(name)).otherwise(expr)
    return expr


def staged_sources(datasets: DataFrame) -> DataFrame:
    return datasets.filter(F.col("staging_table").isNotNull() & F.col("shape").isin(*SHAPES))


def run_steps(datasets: DataFrame) -> DataFrame:
    """Per staged source its history targets in order: source_id, step (1-based), target_table,
    target."""
    return staged_sources(datasets).select(
        "source_id", F.posexplode(F.coalesce("history_targets", F.array().cast("array<string>"))).alias("i", "target_table")
    ).select("source_id", (F.col("i") + 1).alias("step"), "target_table", _target_name(F.col("target_table")).alias("target"))


class Loads:
    """Staging and per-target checks of a set of files (any number per source).

    ``files``: source_id, file_name, extract_id, run_ts and an ordering column ``pos``.
    """

    def __init__(self, t: Tables, files: DataFrame):
        self.t = t
        self.files = files
        datasets = staged_sources(t.datasets)
        typed = cut_lineage(typed_lines(lines_of(t, files), datasets, *SHAPES.values()), "typed")
        judged = cut_lineage(verdicts(typed).select("file_name", "accepted", "bad_rows"), "verdicts")
        self.verdicts = files.join(judged, "file_name", "left")
        accepted = judged.filter("accepted")
        eid = files.select("file_name", F.col("extract_id").alias("_eid"))
        self.staged = {}
        self.clean = {}
        self.stats = {}
        dup_parts = []
        for shape_name, shape in SHAPES.items():
            s = staged_from(typed, accepted, shape).join(eid, "file_name").withColumn("extract_id", F.col("_eid")).drop("_eid")
            self.staged[shape_name] = s
            for target in SHAPE_TARGETS[shape_name]:
                clean = clean_rows(s.filter(target.route()), target)
                self.clean[target.name] = clean
                self.stats[target.name] = route_stats(s, target).select("file_name", "route_rows")
                dup_parts.append(
                    files_with_duplicates(clean, target).select("file_name", F.lit(target.name).alias("target"))
                )
        self.dups = dup_parts[0]
        for p in dup_parts[1:]:
            self.dups = self.dups.unionByName(p)

    def events(self, steps: DataFrame) -> DataFrame:
        """Every step each file would log if nothing stopped the run: source_id, file_name, pos,
        extract_id, run_ts, step (0 = staging), step_name, target_table, target, status,
        error_message."""
        v = self.verdicts
        staging_table = staged_sources(self.t.datasets).select("source_id", "staging_table")
        ok = F.coalesce(F.col("accepted"), F.lit(False))
        raw = v.join(staging_table, "source_id").select(
            "source_id",
            "file_name",
            "pos",
            "extract_id",
            "run_ts",
            F.lit(0).alias("step"),
            F.lit(RAW_TO_STAGING).alias("step_name"),
            F.col("staging_table").alias("target_table"),
            F.lit(None).cast("string").alias("target"),
            F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
            F.when(
                ~ok,
                F.when(
                    F.col("accepted").isNull(),
                    F.concat(F.lit("Snapshot "), F.col("file_name"), F.lit(" has no stored content")),
                ).otherwise(
                    F.concat(
                        F.lit("Snapshot "),
                        F.col("file_name"),
                        F.lit(" rejected by the strict load: "),
                        F.col("bad_rows").cast("string"),
                        F.lit(" bad records"),
                    )
                ),
            ).alias("error_message"),
        )
        dups = self.dups.withColumn("_dup", F.lit(True))
        unknown = F.col("target").isNull()
        merges = (
            self.files.join(steps, "source_id")
            .join(dups, ["file_name", "target"], "left")
            .select(
                "source_id",
                "file_name",
                "pos",
                "extract_id",
                "run_ts",
                "step",
                F.lit(STAGING_TO_ODS).alias("step_name"),
                "target_table",
                "target",
                F.when(unknown | F.col("_dup"), F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
                F.when(unknown, F.concat(F.lit("No merge is defined for history table "), F.col("target_table"))).when(
                    F.col("_dup"),
                    F.concat(
                        F.lit("Duplicate key after trimming in "), F.col("file_name"), F.lit(" for "), F.col("target_table")
                    ),
                ).alias("error_message"),
            )
        )
        return raw.unionByName(merges)


def cut_at_first_failure(events: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Drop every event after the first FAILED one within each group ``by`` (all events when
    ``by`` is empty), ordering by ``order``."""
    key = F.struct(*order)
    failed = events.filter(F.col("status") == "FAILED")
    if by:
        first = failed.groupBy(*by).agg(F.min(key).alias("_stop"))
        joined = events.join(first, by, "left")
    else:
        first = failed.agg(F.min(key).alias("_stop"))
        joined = events.crossJoin(F.broadcast(first))
    return joined.filter(F.col("_stop").isNull() | (key <= F.col("_stop"))).drop("_stop")


def _log_rows(events: DataFrame, loaded_ts: Column) -> DataFrame:
    return events.select(
        "extract_id",
        "step_name",
        "source_id",
        F.when(F.col("step_name") == RAW_TO_STAGING, F.col("file_name")).alias("source_file"),
        "target_table",
        "status",
        truncate_error(F.col("error_message")).alias("error_message"),
        loaded_ts.cast(TS).alias("loaded_ts"),
        "pos",
        "step",
    )


def _archive_events(events: DataFrame, file_events: DataFrame, at: Column) -> DataFrame:
    """'processed' landing events for the files a run loaded."""
    loaded = events.filter((F.col("step_name") == RAW_TO_STAGING) & (F.col("status") == "SUCCESS"))
    sizes = file_events.filter(F.col("folder") == "raw").groupBy("source_id", "file_name").agg(
        F.max("size_bytes").alias("size_bytes")
    )
    return loaded.join(sizes, ["source_id", "file_name"], "left").select(
        F.concat(F.lit("data/processed/"), F.col("source_id"), F.lit("/"), F.col("file_name")).alias("file_path"),
        "source_id",
        "file_name",
        F.lit("processed").alias("folder"),
        at.cast(TS).alias("event_ts"),
        F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
    )


def _next_extract_id(t: Tables) -> Column:
    ids = t.load_log.select("extract_id")
    if isinstance(t, LoaderTables):
        ids = ids.unionByName(t.started.select("extract_id"))
    return ids.agg((F.coalesce(F.max("extract_id"), F.lit(0)) + 1).cast("bigint").alias("_e"))


class RunResult:
    """What a run wrote: audit rows, staging tables by shape and archive events (None if it broke off)."""

    def __init__(self, t: LoaderTables, audit: DataFrame | None, staging: dict[str, DataFrame], archive: DataFrame | None):
        self.t = t
        self.audit = audit
        self.staging = staging
        self.archive = archive

    def history(self, target_name: str) -> DataFrame:
        """A whole history as the run left it."""
        return self.t.history(TARGETS[target_name])


def listed_sources(datasets: DataFrame, only: list[str] | DataFrame | None) -> DataFrame:
    """The registered sources that ``only`` lists, by id or in a column ``source_id``: each once, and all
    for None.  An unknown id is an error."""
    if only is None:
        return datasets
    if isinstance(only, DataFrame):
        ids = only.select("source_id")
    else:
        ids = datasets.sparkSession.createDataFrame([(source,) for source in only], "source_id string")
    unknown = ids.join(datasets, "source_id", "left_anti").limit(10).collect()
    if unknown:
        raise ValueError(f"unknown sources: {', '.join(sorted({str(r.source_id) for r in unknown}))}")
    return datasets.join(ids, "source_id", "left_semi")


def merge_loads(t: LoaderTables, loads: Loads, events: DataFrame, run_id: int) -> None:
    """Merge every file whose merge succeeds in ``events`` into its histories.  Other sources are neither
    read nor written."""
    for target_name, target in TARGETS.items():
        merged = events.filter((F.col("target") == target_name) & (F.col("status") == "SUCCESS")).select("file_name")
        batches = (
            loads.files.join(merged, "file_name", "left_semi")
            .join(loads.stats[target_name], "file_name")
            .filter("route_rows > 0")
            .select("source_id", "file_name", "run_ts", "extract_id", "route_rows", F.lit(False).alias("failed"))
        )
        batches = cut_lineage(batches, "batches")
        if batches.isEmpty():
            continue
        current = t.history(target).filter("is_current").join(batches, "source_id", "left_semi")
        rows = merge_snapshot(current, loads.clean[target_name], batches, target)
        t.add_history(target, rows, batches, run_id)


def write_staging(t: LoaderTables, loads: Loads, events: DataFrame, run_id: int) -> dict[str, DataFrame]:
    """Write the staging rows of every file whose load succeeds in ``events``."""
    loaded = events.filter((F.col("step") == 0) & (F.col("status") == "SUCCESS")).select("file_name")
    return {
        shape_name: t.add(f"staging-{shape_name}", in_file_order(staged.join(loaded, "file_name", "left_semi")), run_id)
        for shape_name, staged in loads.staged.items()
    }


def load_and_log(t: LoaderTables, loads: Loads, events: DataFrame, run_ts: dt.datetime, run_id: int) -> RunResult:
    """Do what ``events`` say: stage, merge, archive and log, and then commit the run."""
    staging = write_staging(t, loads, events, run_id)
    merge_loads(t, loads, events, run_id)
    archive = t.add("file_events", _archive_events(events, t.file_events, ts_lit(run_ts)), run_id)
    audit = t.add("load_log", append_log_rows(t.load_log, _log_rows(events, ts_lit(run_ts)), ["source_id", "step"]), run_id)
    t.add("committed", t.spark.range(1).select(F.lit(run_id).cast("bigint").alias("extract_id")), run_id)
    return RunResult(t, audit, staging, archive)


def start_run(t: LoaderTables, run_ts: dt.datetime) -> int:
    """Draw the id of a new run and note that it has started, so that no other run gets the same."""
    run_id = _next_extract_id(t).first()._e
    marker = t.spark.range(1).select(F.lit(run_id).cast("bigint").alias("extract_id"), ts_lit(run_ts).alias("run_ts"), F.lit("STARTED").alias("status"))
    t.add("started", marker, run_id)
    return run_id


def run_once(
    t: LoaderTables,
    run_ts: dt.datetime,
    stop_after_staging: bool = False,
    only: list[str] | DataFrame | None = None,
) -> RunResult:
    """One scheduled run over every staged source, in ascending source_id.

    ``only`` lists the sources to load; others stay as they are, and an unknown one fails the run before it
    changes anything.  With ``stop_after_staging`` the run halts after the first source's staging write, as
    a crash would, and writes nothing else.
    """
    sources = staged_sources(listed_sources(t.datasets, only)).select("source_id", "staging_table")
    run_id = start_run(t, run_ts)

    of_run = [F.lit(run_id).cast("bigint").alias("extract_id"), ts_lit(run_ts).alias("run_ts"), F.lit(1).alias("pos")]
    nxt = pending(t.file_events, t.load_log).groupBy("source_id").agg(F.min("file_name").alias("file_name"))
    chosen = cut_lineage(nxt.join(sources, "source_id", "left_semi").select("source_id", "file_name", *of_run), "chosen")
    loads = Loads(t, chosen)
    events = loads.events(run_steps(t.datasets))
    skipped = sources.join(chosen, "source_id", "left_anti").select(
        "source_id",
        F.lit(None).cast("string").alias("file_name"),
        *of_run,
        F.lit(0).alias("step"),
        F.lit(RAW_TO_STAGING).alias("step_name"),
        F.col("staging_table").alias("target_table"),
        F.lit(None).cast("string").alias("target"),
        F.lit("SKIPPED").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )
    events = cut_lineage(cut_at_first_failure(events.unionByName(skipped), [], ["source_id", "step"]), "run-events")

    if stop_after_staging:
        first = chosen.agg(F.min("source_id").alias("source_id"))
        return RunResult(t, None, write_staging(t, loads, events.join(first, "source_id", "left_semi"), run_id), None)
    return load_and_log(t, loads, events, run_ts, run_id)


def ingest_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    root: str | None = None,
    only: list[str] | DataFrame | None = None,
) -> DataFrame:
    """One scheduled run: each staged source's oldest pending snapshot is staged, merged into every
    history target, archived and logged; the first failure ends the run.  Returns the audit rows
    the run appends.

    The run goes on from the runs committed under ``root``, a shared folder (a new one by default), and is
    kept there itself; one run at a time may use it.  ``only`` lists the sources to load."""
    return run_once(LoaderTables(spark, data_dir, root), run_ts, only=only).audit.select(*LOG_COLUMNS)


def append_audit(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The audit rows one run appends, with log keys continuing the existing log in event order
    (sources by id; per source its staging row, then its history targets in order)."""
    return ingest_snapshot_run(spark, data_dir, run_ts)


def consecutive_runs(spark: SparkSession, data_dir: str, first_ts: dt.datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Three daily runs, each going on from the log, archive and histories of those before it, and the
    audit rows of all three.  The last run leaves out the source whose failure ended the second, as an
    operator would until its file is mended."""
    root = root or work_path(spark, "runs")
    audits = [ingest_snapshot_run(spark, data_dir, first_ts + dt.timedelta(days=day), root) for day in range(2)]
    staged = staged_sources(Tables(spark, data_dir).datasets)
    sound = staged.join(audits[1].filter("status = 'FAILED'"), "source_id", "left_anti")
    audits.append(ingest_snapshot_run(spark, data_dir, first_ts + dt.timedelta(days=2), root, sound))
    return reduce(DataFrame.unionByName, audits)


def resume_after_crash(
    spark: SparkSession,
    data_dir: str,
    first_ts: dt.datetime = DEFAULT_RUN_TS,
    second_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(hours=1),
) -> DataFrame:
    """A run that crashes after its first staging write, then a fresh run with a new id.

    The crashed run leaves a STARTED marker and a staging table, and no history or log rows; the
    second run draws an id past the marker and does the whole job.  Returns the incidence
    history after the second run.
    """
    root = work_path(spark, "runs")
    run_once(LoaderTables(spark, data_dir, root), first_ts, stop_after_staging=True)
    return run_once(LoaderTables(spark, data_dir, root), second_ts).history("incidence")


def backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat runs until every staged source has loaded all its pending snapshots in name order,
    or is blocked by a failing file.  Run k loads the k-th pending file of every source, with
    run_ts = the time in the file's name; the first failure ends that source's catch-up.
    Returns the final incidence history of the incidence sources that had pending files."""
    t = Tables(spark, data_dir)
    e0 = _next_extract_id(t)
    waiting = pending(t.file_events, t.load_log).join(
        staged_sources(t.datasets).select("source_id"), "source_id", "left_semi"
    )
    # One small row per file.  Once written, its size is known, and the lines needn't move to be joined with it.
    files = cut_lineage(
        rank_within(waiting, "source_id", ["file_name"], name_day(), "pos")
        .crossJoin(F.broadcast(e0))
        .select(
            "source_id",
            "file_name",
            "pos",
            (F.col("_e") + F.col("pos") - 1).cast("bigint").alias("extract_id"),
            name_time("file_name").alias("run_ts"),
        ),
        "pending",
    )
    loads = Loads(t, files)
    events = cut_lineage(
        cut_at_first_failure(loads.events(run_steps(t.datasets)), ["source_id"], ["pos", "step"]), "catchup-events"
    )

    histories = {}
    for target_name, target in TARGETS.items():
        merged = events.filter((F.col("target") == target_name) & (F.col("status") == "SUCCESS"))
        effective = cut_lineage(
            files.join(merged.select("file_name"), "file_name", "left_semi")
            .join(loads.stats[target_name], "file_name", "left")
            .filter(F.coalesce(F.col("route_rows"), F.lit(0)) > 0)
            .select("source_id", "file_name", "run_ts", "extract_id"),
            "effective",
        )
        cells = loads.clean[target_name].join(effective.select("file_name"), "file_name", "left_semi")
        if target_name == "incidence":
            touched = files.select("source_id").distinct()
            base = (
                t.incidence_history.join(touched, "source_id", "left_semi")
                .join(sources_of_shape(t.datasets, "incidence").select("source_id"), "source_id", "left_semi")
                .select(*target.history_columns)
            )
        else:
            base = None
        histories[target_name] = write_table(
            replay(cells, effective, target, base), f"history-{target_name}", partition_by=["is_current"]
        )

    loaded = events.filter((F.col("step") == 0) & (F.col("status") == "SUCCESS"))
    last_loaded = loaded.groupBy("source_id").agg(F.max("file_name").alias("file_name"))
    for shape_name, staged in loads.staged.items():
        last = staged.join(last_loaded.select("file_name"), "file_name", "left_semi")
        write_table(in_file_order(last), f"staging-{shape_name}")
    write_table(_archive_events(events, t.file_events, F.col("run_ts")), "archive-events")
    append_log_rows(t.load_log, _log_rows(events, F.col("run_ts")), ["pos", "source_id", "step"])
    return histories["incidence"]
