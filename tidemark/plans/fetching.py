"""Complete runs, from the request to the publisher to the merged history.

Every dataset is fetched with its member selection and response format, and each answer is landed
unchanged.  What is staged is read back from the landed file, so the file alone is enough to repeat a load.
Unlike in a scheduled run over waiting files, a failure ends the run for its own source only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.common import DEFAULT_API_ROOT, DEFAULT_RUN_TS, ts_lit
from tidemark.plans.cubes import request_bodies
from tidemark.plans.ingest import Loads, cut_at_first_failure, listed_sources, load_and_log, run_steps, staged_sources, start_run
from tidemark.session import cut_lineage
from tidemark.sources.batches import LoaderTables
from tidemark.sources.extract import Transport, fetch_responses, urllib_transport
from tidemark.sources.landing import archive_files, land_responses, read_landed
from tidemark.spec import TARGETS


def fetch_and_land(datasets: DataFrame, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, transport: Transport = urllib_transport, api_root: str = DEFAULT_API_ROOT) -> DataFrame:
    """Fetch every dataset and keep each answer as <root>/raw/<source_id>/<source_id>_<run_ts>.csv.

    Returns one row for each dataset: source_id, url, file_name, n_bytes, content_md5 and error; the middle
    three are NULL where no answer came."""
    answers = cut_lineage(fetch_responses(request_bodies(datasets, api_root), run_ts, transport), "answers")
    answered = F.col("content").isNotNull()
    land_responses(answers.filter(answered), root)
    return answers.select("source_id", "url", F.when(answered, F.col("file_name")).alias("file_name"), "n_bytes", F.md5("content").alias("content_md5"), "error")


def fetch_and_load(
    t: LoaderTables,
    transport: Transport = urllib_transport,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    api_root: str = DEFAULT_API_ROOT,
    only: list[str] | DataFrame | None = None,
) -> DataFrame:
    """Fetch the datasets that ``only`` lists (all by default), land, stage and merge them in one run.

    An unknown id fails the run before any request.  Files lie under ``files`` in the run's root; those
    staged are moved to its processed folder.  Returns one row for each dataset: source_id, file_name,
    n_bytes, content_md5, staged_rows, opened_versions (over all its histories) and status: FAILED without an
    answer, for a rejected file or a failed merge, SKIPPED for datasets that are only landed, else SUCCESS."""
    datasets = listed_sources(t.datasets, only)
    run_id = start_run(t, run_ts)
    files_root = f"{t.root}/files"
    fetched = fetch_and_land(datasets, files_root, run_ts, transport, api_root)
    landed = fetched.filter("file_name IS NOT NULL").select("source_id", "file_name")

    of_run = [F.lit(run_id).cast("bigint").alias("extract_id"), ts_lit(run_ts).alias("run_ts"), F.lit(1).alias("pos")]
    files = landed.join(staged_sources(datasets), "source_id", "left_semi").select("source_id", "file_name", *of_run)
    if not landed.isEmpty():
        stamp = run_ts.strftime("%Y%m%d_%H%M%S")
        t.put("snapshot_lines", read_landed(t.spark, f"{files_root}/raw/*/*_{stamp}.csv"))
    loads = Loads(t, files)
    events = cut_at_first_failure(loads.events(run_steps(t.datasets)), ["source_id"], ["step"])
    events = cut_lineage(events, "run-events")
    run = load_and_log(t, loads, events, run_ts, run_id)
    archive_files(events.filter("step = 0 AND status = 'SUCCESS'"), files_root)

    def counts(tables: list[DataFrame], name: str) -> DataFrame:
        rows = reduce(DataFrame.union, (table.select("source_id") for table in tables))
        return rows.groupBy("source_id").agg(F.count("*").alias(name))

    opened = [run.history(name).filter(F.col("extract_id") == run_id) for name in TARGETS]
    failed = events.filter("status = 'FAILED'").select("source_id").distinct().withColumn("failed", F.lit(True))
    status = F.when(F.col("file_name").isNull() | F.col("failed"), "FAILED").when(F.col("staging_table").isNull(), "SKIPPED").otherwise("SUCCESS")
    return (
        fetched.join(datasets.select("source_id", "staging_table"), "source_id")
        .join(counts(list(run.staging.values()), "staged_rows"), "source_id", "left")
        .join(counts(opened, "opened_versions"), "source_id", "left")
        .join(failed, "source_id", "left")
        .select(
            "source_id",
            "file_name",
            "n_bytes",
            "content_md5",
            F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
            F.coalesce("opened_versions", F.lit(0)).alias("opened_versions"),
            status.alias("status"),
        )
    )
