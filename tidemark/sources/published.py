"""A publisher's table as a Spark table: ``published_table``, a data source that sends what a query asks
for.

The table has a column for each dimension, named by its code and holding labels, and ``value``.  Filters
on dimensions become the request's member selection, so the publisher sends only the cells a query needs.
A table with more cells than one request may ask for is fetched in several, each for part of the
members.  Every request is a partition of its own: requests run side by side, and a failed task repeats
its own request only.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from math import prod

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.extract import Transport, request_body, urllib_transport

# The source runs on executors; ship it with the job so that workers need only pyspark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chosen_members(variables: list[dict], selection: list[dict]) -> dict[str, list[str]]:
    """The member codes of each dimension that a configured selection admits; all where it names none.
    Unknown dimensions are ignored, and unknown codes add nothing."""
    members = {v["code"]: list(v["values"]) for v in variables}
    for entry in selection:
        if entry["code"] in members:
            asked = entry["selection"]["values"] or []
            members[entry["code"]] = [code for code in members[entry["code"]] if code in asked]
    return members


def requests_within(members: dict[str, list[str]], limit: int) -> list[dict[str, list[str]]]:
    """Divide a selection into selections of at most ``limit`` cells that cover each of its cells once.
    The longest dimension is halved until the parts fit; a selection without cells needs no request."""
    cells = prod(map(len, members.values()))
    if cells <= limit:
        return [members] if cells else []
    longest = max(members, key=lambda code: len(members[code]))
    middle = len(members[longest]) // 2
    halves = members[longest][:middle], members[longest][middle:]
    return [part for half in halves for part in requests_within(members | {longest: half}, limit)]


class Request(InputPartition):
    def __init__(self, members: dict[str, list[str]]):
        super().__init__(None)
        self.members = members


class PublishedTable(DataSource):
    """Options: ``url``; ``variables``, the table's metadata as JSON (code, values, value_texts); and, where
    wanted, ``selection`` (JSON), ``delimiter``, ``response_format``, ``timeout`` and ``max_cells``."""

    transport: Transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "published_table"

    def schema(self) -> StructType:
        codes = [v["code"] for v in json.loads(self.options["variables"])]
        return StructType([StructField(code, StringType()) for code in (*codes, "value")])

    def reader(self, schema: StructType) -> TableReader:
        return TableReader(dict(self.options), self.transport)


class TableReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport):
        self.options = options
        self.transport = transport
        self.variables = json.loads(options["variables"])
        self.members = chosen_members(self.variables, json.loads(options.get("selection", "null")) or [])

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep only members whose label a filter admits.  Labels may be delivered with spaces around
        them, so Spark still applies every filter; one that names an unknown label isn't used."""
        for condition in filters:
            yield condition
            variable = next((v for v in self.variables if (v["code"],) == condition.attribute), None) if isinstance(condition, EqualTo | In) else None
            if variable:
                asked = condition.value if isinstance(condition, In) else [condition.value]
                labels = {label.strip(" ") for label in asked if label is not None}
                if labels <= {text.strip(" ") for text in variable["value_texts"]}:
                    known = dict(zip(variable["values"], variable["value_texts"]))
                    own = self.members[variable["code"]]
                    self.members[variable["code"]] = [code for code in own if known[code].strip(" ") in labels]

    def partitions(self) -> list[Request]:
        # A table without cells still needs one partition, which asks for nothing.
        return [Request(part) for part in requests_within(self.members, int(self.options.get("max_cells", 100_000)))] or [Request({})]

    def read(self, partition: Request) -> Iterator[tuple]:
        import csv
        import io

        if not partition.members:
            return
        query = [{"code": code, "selection": {"filter": "item", "values": values}} for code, values in partition.members.items()]
        body = request_body(query, self.options.get("response_format", "csv2"))
        answer = self.transport(self.options["url"], body, int(self.options.get("timeout", 30)))
        lines = csv.reader(io.StringIO(answer.decode("utf-8-sig"), newline=""), delimiter=self.options.get("delimiter", ","))
        next(lines, None)
        # The time dimension comes first in the metadata and last among the labels of a line.
        order = sorted(range(len(self.variables)), key=lambda i: bool(self.variables[i].get("time")))
        for fields in lines:
            if fields:
                if len(fields) != len(order) + 1:
                    raise ValueError(f"{self.options['url']} sent a record with {len(fields)} fields instead of {len(order) + 1}")
                labels = dict(zip(order, fields))
                yield (*(labels[i] for i in range(len(order))), fields[-1])


def published_table(spark: SparkSession, url: str, variables: list[dict], transport: Transport = urllib_transport, selection: list[dict] | None = None, **options) -> DataFrame:
    """The table at ``url`` with the dimensions ``variables``, restricted to a configured ``selection``.

    Other ``options`` are those of :class:`PublishedTable`.  Switches on the session's filter pushdown for
    Python sources, without which whole tables are fetched and filtered afterwards."""
    source = type("PublishedTable", (PublishedTable,), {"transport": staticmethod(transport)})
    spark.dataSource.register(source)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    described = {"url": url, "variables": json.dumps(variables), "selection": json.dumps(selection or [])}
    return spark.read.format(source.name()).options(**described, **options).load()
