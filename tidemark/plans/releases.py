"""Jobs that judge whole releases: which to publish, and which were shown when a newer one was known."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.replay import replay
from tidemark.operators.sequence import name_day, rank_within
from tidemark.plans.common import loader_files, parse_together, staged_rows, write_table
from tidemark.plans.replays import TargetFiles
from tidemark.session import cut_lineage, work_path
from tidemark.sources.tables import Tables
from tidemark.spec import INCIDENCE_TARGET, SHAPE_TARGETS, Target

MAX_LOSS = 0.1


def _target_files(t: Tables, target: Target) -> TargetFiles:
    files = loader_files(t, target.shape.name).withColumn("extract_id", F.col("file_rank").cast("bigint"))
    return TargetFiles(target, files, staged_rows(t, target.shape.name))


def outdated_loads(loads: DataFrame) -> DataFrame:
    """Loads (log_key, source_id, file_name, loaded_ts) of a file older than the newest one loaded by then,
    with ``newest_file`` and ``shown_until``, the time of the source's next load."""
    order, day = ["loaded_ts", "log_key"], F.to_date("loaded_ts")
    placed = rank_within(loads, "source_id", order, day, "_place", following={"loaded_ts": "shown_until"}).withColumn("_day", day)
    # The newest file so far is the day's or that of an earlier day, so no window holds all of a source's loads.
    earlier = Window.partitionBy("source_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = placed.groupBy("source_id", "_day").agg(F.max("file_name").alias("_newest")).withColumn("_before", F.max("_newest").over(earlier))
    so_far = Window.partitionBy("source_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    newest = F.greatest(F.max("file_name").over(so_far), "_before")
    return placed.join(days, ["source_id", "_day"]).withColumn("newest_file", newest).filter("file_name < newest_file").drop("_day", "_place", "_newest", "_before")


def _outdated_figures(judged: TargetFiles, log: DataFrame, target: Target) -> DataFrame:
    loads = log.join(judged.effective.select("source_id", "file_name"), ["source_id", "file_name"])
    outdated = cut_lineage(outdated_loads(loads), "outdated")
    sides = F.explode(F.array(*(F.struct(F.col(name).alias("file_name"), F.lit(name == "file_name").alias("shown")) for name in ("file_name", "newest_file"))))
    wanted = outdated.select("log_key", sides.alias("side")).select("log_key", "side.*")
    key = F.array(*target.key_labels, F.col("year").cast("string"))
    value = F.col(target.measure).cast("decimal(12,1)")
    cells = judged.cells.select("file_name", key.alias("key"), value.alias("value")).join(wanted, "file_name")
    # Each of the two files has at most one figure of a key, whose value may be NULL.
    figures = [f for name, own in (("shown", F.col("shown")), ("newest", ~F.col("shown"))) for f in (F.count_if(own).alias(f"_{name}"), F.max(F.when(own, F.col("value"))).alias(f"{name}_value"))]
    pairs = cells.groupBy("log_key", "key").agg(*figures)
    change = (
        F.when(F.col("_shown") == 0, "not_shown")
        .when(F.col("_newest") == 0, "withdrawn")
        .when(~F.col("shown_value").eqNullSafe(F.col("newest_value")), "differs")
    )
    return pairs.withColumn("change", change).filter("change IS NOT NULL").join(outdated, "log_key").select(
        "log_key",
        "source_id",
        F.lit(target.name).alias("target"),
        F.col("file_name").alias("shown_file"),
        "newest_file",
        "key",
        "change",
        "shown_value",
        "newest_value",
        F.col("loaded_ts").alias("shown_from"),
        "shown_until",
    )


def outdated_figures_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that readers saw outdated because an older release was loaded over a newer one, and for how
    long: the value shown beside that of the newest release loaded by then.  Loads that changed nothing are
    left out."""
    t = Tables(spark, data_dir)
    parse_together(t)
    log = t.load_log.filter("step_name = 'raw_to_staging' AND status = 'SUCCESS'").select("log_key", "source_id", F.col("source_file").alias("file_name"), "loaded_ts")
    targets = [target for group in SHAPE_TARGETS.values() for target in group]
    return reduce(DataFrame.unionByName, (_outdated_figures(_target_files(t, target), log, target) for target in targets))


def losses(cells: DataFrame, files: DataFrame, keys: list[str], max_loss: Column) -> DataFrame:
    """How many figures each release would newly lose, by the release published last before it.

    ``files``: source_id, ``seq`` (1, 2, ... within the source) and ``n_keys``; ``cells``: the keys of each
    file with its ``seq``.  Returns source_id, last, seq, newly_lost and ``suspect``.  A release is compared
    with the one just before it, and with an earlier one only if all between them would be held back.
    """
    figure = Window.partitionBy(*keys).orderBy("seq")
    gone = cells.withColumn("_next", F.lead("seq").over(figure)).filter("_next IS NULL OR _next > seq + 1")
    # A key that one release holds and the next one lacks.
    lost = cut_lineage(gone.select(*keys, (F.col("seq") + 1).alias("seq")).join(files.select("source_id", "seq"), ["source_id", "seq"]), "lost")
    sizes = files.select("source_id", F.col("seq").alias("last"), "n_keys")

    def judge(pairs: DataFrame, counts: DataFrame, by: list[str]) -> DataFrame:
        counted = pairs.join(counts, by, "left").withColumn("newly_lost", F.coalesce("newly_lost", F.lit(0)))
        judged = counted.join(sizes, ["source_id", "last"]).withColumn("suspect", F.col("newly_lost") > max_loss * F.col("n_keys"))
        return cut_lineage(judged.select("source_id", "last", "seq", "newly_lost", "suspect"), "losses")

    pairs = files.filter("seq > 1").select("source_id", (F.col("seq") - 1).alias("last"), "seq")
    found = [judge(pairs, lost.groupBy("source_id", "seq").agg(F.count("*").alias("newly_lost")), ["source_id", "seq"])]
    # One round for each further release that a source's longest series of losses could hold back.
    while not (held := found[-1].filter("suspect")).isEmpty():
        pairs = held.select("source_id", "last", (F.col("seq") + 1).alias("seq")).join(files.select("source_id", "seq"), ["source_id", "seq"])
        published = cells.select(*keys, F.col("seq").alias("last"))
        both = lost.join(pairs, ["source_id", "seq"]).join(published, [*keys, "last"])
        found.append(judge(pairs, both.groupBy("source_id", "last", "seq").agg(F.count("*").alias("newly_lost")), ["source_id", "last", "seq"]))
    return reduce(DataFrame.unionByName, found)


def decisions(found: DataFrame, bucket: Column) -> DataFrame:
    """Per release after a source's first one: ``newly_lost`` against the release really published last, and
    whether it is ``held``.

    Only releases that are suspect against some earlier one can be held.  They are decided in order within
    each unbroken series of such releases, which begins after one that is published in any case."""
    doubtful = found.filter("suspect").groupBy("source_id", "seq").agg(F.collect_list("last").alias("against"))
    ranked = rank_within(doubtful, "source_id", ["seq"], bucket, "_place")
    series = ranked.groupBy("source_id", (F.col("seq") - F.col("_place")).alias("_series")).agg(F.sort_array(F.collect_list(F.struct("seq", "against"))).alias("releases"))
    start = F.struct((F.col("releases")[0]["seq"] - 1).alias("last"), F.array().cast("array<struct<seq:int,last:int>>").alias("held"))

    def step(state: Column, release: Column) -> Column:
        held = F.array_contains(release["against"], state["last"])
        entry = F.array(F.struct(release["seq"].alias("seq"), state["last"].alias("last")))
        return F.struct(
            F.when(held, state["last"]).otherwise(release["seq"]).alias("last"),
            F.when(held, F.concat(state["held"], entry)).otherwise(state["held"]).alias("held"),
        )

    held = series.select("source_id", F.inline(F.aggregate("releases", start, step)["held"]))
    # After a held release the last published one stays the same.
    before = held.select("source_id", (F.col("seq") + 1).alias("seq"), F.col("last").alias("_kept"))
    placed = found.join(before, ["source_id", "seq"], "left").filter(F.col("last") == F.coalesce("_kept", F.col("seq") - 1))
    return placed.select("source_id", "seq", "newly_lost", F.col("suspect").alias("held"))


def hold_suspect_releases(spark: SparkSession, data_dir: str, max_loss: float = MAX_LOSS, root: str | None = None) -> DataFrame:
    """Every incidence release with its status: published, held, empty or rejected.

    A release is held if it newly loses more than ``max_loss`` of the figures published last; a loss that
    the next release repeats is accepted.  Writes two tables under ``root`` (a new folder by default):
    ``history-incidence``, merged from the published releases, and ``held-files``, for a later decision."""
    t = Tables(spark, data_dir)
    root = root or work_path(spark, "held-releases")
    target = INCIDENCE_TARGET
    judged = _target_files(t, target)
    usable = cut_lineage(rank_within(judged.effective, "source_id", ["file_name"], name_day(), "seq"), "numbered")
    cells = cut_lineage(judged.cells.join(usable.select("file_name", "seq"), "file_name"), "cells")
    n_keys = cells.groupBy("file_name").agg(F.count("*").alias("n_keys"))
    files = cut_lineage(usable.join(n_keys, "file_name", "left").withColumn("n_keys", F.coalesce("n_keys", F.lit(0))), "usable")

    found = losses(cells.select(*target.key_columns, "seq"), files, target.key_columns, F.lit(Decimal(str(max_loss))))
    decided = cut_lineage(files.join(decisions(found, F.shiftright("seq", 10)), ["source_id", "seq"], "left").withColumn("held", F.coalesce("held", F.lit(False))), "decided")
    write_table(decided.filter("held").select("source_id", "file_name"), "held-files", root=root)
    published = decided.filter("NOT held").select("source_id", "file_name", "run_ts", "extract_id")
    history = write_table(replay(cells.drop("extract_id", "seq"), published, target), "history-incidence", partition_by=["is_current"], root=root)

    def merged(time: str, name: str) -> DataFrame:
        return history.filter(F.col(time).isNotNull()).groupBy("source_id", F.col(time).alias("run_ts")).agg(F.count("*").alias(name))

    status = (
        F.when(F.col("status") == "empty_route", "empty").when(F.col("status") != "merged", "rejected").when(F.col("held"), "held").otherwise("published")
    )
    lost = F.when(F.col("status") == "merged", F.coalesce("newly_lost", F.lit(0)))
    out = judged.files.join(decided.select("file_name", "held", "newly_lost"), "file_name", "left")
    for time, name in (("valid_from", "opened"), ("valid_to", "closed")):
        out = out.join(merged(time, name), ["source_id", "run_ts"], "left")
    zero = F.lit(0)
    return out.select("source_id", "file_name", status.alias("status"), lost.alias("newly_lost"), F.coalesce("opened", zero).alias("opened"), F.coalesce("closed", zero).alias("closed"))
