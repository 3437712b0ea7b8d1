"""Round trips of the landing writer, the gzip scan, the fetcher and the streaming jobs."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.operators.staging import strict_verdicts
from tidemark.plans import records, replays
from tidemark.sources import landing
from tidemark.sources.extract import fetch_responses
from tidemark.sources.landing import land_files, land_responses, read_landed
from tidemark.streaming import jobs


def test_landed_files_read_back_to_their_lines(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/snapshot_lines.parquet")
    landed = {r.file_name: r for r in land_files(lines, str(tmp_path)).collect()}
    stored = {}
    for r in lines.collect():
        stored.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert set(landed) == set(stored)
    for name, rows in stored.items():
        data = Path(landed[name].path).read_bytes()
        if name.endswith(".gz"):
            data = gzip.decompress(data)
        text = [line for _, line in sorted(rows)]
        assert data.decode("utf-8").split("\n")[:-1] == text
        assert landed[name].n_lines == len(text)
        assert landed[name].n_bytes == len(data)
    more = lines.limit(1).select(F.lit("S0").alias("source_id"), F.lit("S0_20240101_000000.csv").alias("file_name"), "line_no", F.lit("é").alias("line"))
    again = land_files(lines.select(*more.columns).union(more), str(tmp_path)).collect()
    assert [(r.file_name, r.n_lines, r.n_bytes) for r in again] == [("S0_20240101_000000.csv", 1, 3)]
    assert [p.name for p in tmp_path.iterdir()] == ["raw"]


def test_a_repeated_task_lists_what_its_first_attempt_moved(spark, tmp_path):
    # Made-up files: one is new, one was there before, and one was moved before the first attempt broke off.
    import pyarrow as pa

    for place in ("run/files/a", "run/files/b", "raw/S/b", "raw/S/c"):
        (tmp_path / place).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / place).write_text(place)
    rows = pa.RecordBatch.from_pylist([{"source_id": "S", "file_name": n, "waiting": f"files/{n}"} for n in "abc"])
    for _ in range(2):
        listed = next(landing._mover(str(tmp_path), "run/{waiting}", "raw/{source_id}/{file_name}")([rows]))
        assert listed.column("file_name").to_pylist() == ["a", "c"]
    assert (tmp_path / "raw/S/b").read_text() == "raw/S/b" and (tmp_path / "raw/S/a").read_text() == "run/files/a"


def test_gzip_scan_equals_plain_scan(spark, medium):
    got = records.scan_csv_gzip(spark, medium)
    plain = records.scan_csv_comma(spark, medium).unionByName(records.scan_csv_pipe(spark, medium)).unionByName(
        records.scan_csv_semicolon(spark, medium)
    )
    gz = plain.filter(F.col("file_name").endswith(".csv.gz"))
    assert gz.count() > 0
    def rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert rows(got) == rows(gz.select(*got.columns))


def test_fetch_uses_the_transport_on_executors(spark):
    # Invented requests; the transport echoes what it was sent, so nothing leaves the machine.
    requests = spark.createDataFrame(
        [("S1", "https://api.example.org/v1/a/S1.px", "csv2", 30, [("Vuosi", ("item", ["0", "1"]))])],
        "source_id string, url string, response_format string, timeout_seconds int, "
        "query array<struct<code:string,selection:struct<filter:string,values:array<string>>>>",
    )

    def echo(url, body, timeout):
        return json.dumps({"url": url, "body": json.loads(body), "timeout": timeout}).encode()

    import datetime as dt

    row = fetch_responses(requests, dt.datetime(2024, 5, 6, 7, 8, 9), echo).first()
    sent = json.loads(row.content)
    assert row.file_name == "S1_20240506_070809.csv"
    assert sent["body"]["query"][0]["selection"]["values"] == ["0", "1"]
    assert sent["body"]["response"]["format"] == "csv2" and sent["timeout"] == 30


def test_fetched_responses_land_as_files_that_staging_reads(spark, tmp_path):
    # Invented requests and an invented response with one bad year.
    requests = spark.createDataFrame(
        [(s, f"https://api.example.org/v1/{s}", "csv", 30, []) for s in ("S1", "S2")],
        "source_id string, url string, response_format string, timeout_seconds int, "
        "query array<struct<code:string,selection:struct<filter:string,values:array<string>>>>",
    )
    good = '"Diagnosis","Sex","Age","Year","Cases"\n"F00","Males","0-4","2020",5\n'.encode()
    bad = good + b'"F00","Males","0-4","20201",5\n'

    def answer(url, body, timeout):
        return bad if url.endswith("S2") else good

    import datetime as dt

    responses = fetch_responses(requests, dt.datetime(2024, 5, 6, 7, 8, 9), answer)
    landed = {r.source_id: r for r in land_responses(responses, str(tmp_path)).collect()}
    assert Path(landed["S1"].path).read_bytes() == good and Path(landed["S2"].path).read_bytes() == bad
    datasets = spark.createDataFrame([("S1", "incidence", ","), ("S2", "incidence", ",")], "source_id string, shape string, delimiter string")
    lines = read_landed(spark, f"{tmp_path}/raw/*/*.csv")
    verdicts = {r.file_name: (r.accepted, r.data_rows) for r in strict_verdicts(lines, datasets).collect()}
    assert verdicts == {"S1_20240506_070809.csv": (True, 1), "S2_20240506_070809.csv": (False, 2)}


def _incidence_backfill(spark, folder):
    backfill = replays.history_backfill(spark, folder).filter(F.col("target") == "incidence").drop("target")
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in backfill.collect())


def _long_form(history):
    as_long = history.select(
        "source_id",
        F.array("diagnosis_icd10", "sex", "age_group", F.col("year").cast("string")).alias("key"),
        F.col("incidence_count").cast("decimal(12,1)").alias("measure"),
        "valid_from", "valid_to", "is_current", "record_hash", "extract_id",
    )
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in as_long.collect())


def test_streaming_ingest_equals_backfill(spark, small):
    assert _long_form(jobs.streaming_snapshot_ingest(spark, small)) == _incidence_backfill(spark, small)


def test_streaming_ingest_of_late_and_split_files_over_a_restart(spark, small, tmp_path):
    """Newest files first, every file in two parts, one part a micro-batch, and a restart between."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small}/snapshot_lines.parquet")
    datasets = spark.read.parquet(f"{small}/datasets.parquet")
    names = sorted(set(table["file_name"].to_pylist()))
    late = set(names[::2])
    parts = {}
    for i, (name, line_no) in enumerate(zip(table["file_name"].to_pylist(), table["line_no"].to_pylist())):
        parts.setdefault((name in late, line_no % 2), []).append(i)
    folder = tmp_path / "data" / "snapshot_lines.parquet"
    folder.mkdir(parents=True)
    schema = spark.read.parquet(f"{small}/snapshot_lines.parquet").schema

    def run():
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
        return jobs.ingest_snapshot_stream(lines, datasets, str(tmp_path / "state"))

    keys = sorted(parts)
    for i, key in enumerate(keys):
        pq.write_table(table.take(pa.array(parts[key])), folder / f"part-{i}.parquet")
        if i == 1:
            run()
    expected = _incidence_backfill(spark, small)
    assert len(keys) == 4 and _long_form(run()) == expected
    assert _long_form(run()) == expected  # nothing new: nothing repeated


def test_streaming_monitors_match_batch_counts(spark, small):
    events = spark.read.parquet(f"{small}/file_events.parquet")
    snap = events.filter(F.col("file_name").endswith(".csv") | F.col("file_name").endswith(".csv.gz"))
    raw = snap.filter("folder = 'raw'").select("source_id", "file_name").distinct()
    expected = {r.source_id: r["count"] for r in raw.groupBy("source_id").count().collect()}
    got = {r.source_id: r.landed for r in jobs.streaming_pending_monitor(spark, small).collect()}
    assert got == expected
    log = spark.read.parquet(f"{small}/load_log.parquet")
    counts = jobs.streaming_failure_counts(spark, small)
    assert counts.agg(F.sum(F.col("success") + F.col("failed") + F.col("skipped"))).first()[0] == log.count()


def test_streaming_monitors_against_brute_force(spark, medium):
    import pyarrow.parquet as pq

    events = pq.read_table(f"{medium}/file_events.parquet").to_pylist()
    files = {}
    for e in events:
        if not (e["file_name"].endswith(".csv") or e["file_name"].endswith(".csv.gz")):
            continue
        f = files.setdefault((e["source_id"], e["file_name"]), {"raw": False, "processed": False, "ts": e["event_ts"]})
        f[e["folder"]] = True if e["folder"] in ("raw", "processed") else f.get(e["folder"])
        f["ts"] = max(f["ts"], e["event_ts"])
    expected = {}
    for (sid, _), f in files.items():
        landed, archived, waiting, ts = expected.get(sid, (0, 0, 0, f["ts"]))
        expected[sid] = (landed + f["raw"], archived + f["processed"], waiting + (f["raw"] and not f["processed"]),
                         max(ts, f["ts"]))
    expected = {k: v for k, v in expected.items() if v[0] > 0}
    got = {r.source_id: tuple(r)[1:] for r in jobs.streaming_pending_monitor(spark, medium).collect()}
    assert got == expected

    log = pq.read_table(f"{medium}/load_log.parquet").to_pylist()
    seen, counts = set(), {}
    for r in log:
        if r["log_key"] in seen:
            continue
        seen.add(r["log_key"])
        key = (r["source_id"], r["loaded_ts"].date())
        c = counts.setdefault(key, [0, 0, 0, set()])
        c[["SUCCESS", "FAILED", "SKIPPED"].index(r["status"])] += 1
        if r["status"] == "FAILED" and r["source_file"] is not None:
            c[3].add(r["source_file"])
    expected = {k: (s, f, k_, len(ff)) for k, (s, f, k_, ff) in counts.items()}
    got = {(r.source_id, r.day): tuple(r)[2:] for r in jobs.streaming_failure_counts(spark, medium).collect()}
    assert got == expected
