"""Fetching datasets from the publisher's service.

Requests are rows of a DataFrame; the fetch runs on the executors through ``mapInPandas`` and a
*transport*, a plain callable ``(url, body, timeout) -> bytes``, so the network client can be
swapped (and a test needs no network).  Snapshot names are fixed from the run time before the job
starts, so a retried task produces the same names.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import snapshot_name

# The functions below run on executors; ship them with the job so that workers need only
# pyspark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, bytes, int], bytes]

RESPONSE_SCHEMA = "source_id string, file_name string, url string, n_bytes bigint, content binary, error string"


def request_body(query: list, response_format: str) -> bytes:
    """The JSON body sent for one dataset: its member selection and the response format."""
    return json.dumps({"query": query, "response": {"format": response_format}}, ensure_ascii=False).encode("utf-8")


def urllib_transport(url: str, body: bytes, timeout: int) -> bytes:
    """POST ``body`` as JSON and return the response bytes; an HTTP error raises."""
    import urllib.request

    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


def fetch_responses(requests: DataFrame, fetched_at: dt.datetime, transport: Transport = urllib_transport) -> DataFrame:
    """Fetch every request row (source_id, url, response_format, timeout_seconds, query) and keep
    each raw response under its snapshot name.

    Requests are dealt over all cores, and a task holds one response at a time.  A request that fails (an
    OSError, as all network errors are) has no content but an ``error``.
    :func:`tidemark.sources.landing.land_responses` stores what is fetched."""
    named = requests.withColumn("file_name", snapshot_name("source_id", F.lit(fetched_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")))
    named = named.withColumn("query_json", F.to_json("query"))

    def fetch(frames):
        import pandas as pd

        for frame in frames:
            for row in frame.itertuples(index=False):
                body = request_body(json.loads(row.query_json), row.response_format)
                content, error = None, None
                try:
                    content = transport(row.url, body, int(row.timeout_seconds))
                except OSError as failure:
                    error = f"{type(failure).__name__}: {failure}"
                out = (row.source_id, row.file_name, row.url, None if content is None else len(content), content, error)
                yield pd.DataFrame([out], columns=["source_id", "file_name", "url", "n_bytes", "content", "error"])

    cols = ["source_id", "file_name", "url", "response_format", "timeout_seconds", "query_json"]
    spread = named.select(*cols).repartition(requests.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(fetch, RESPONSE_SCHEMA)
