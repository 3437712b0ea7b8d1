"""Work on groups of any size: rows get places in one order over all groups, and a group is handled
in pieces of consecutive places, so that a very large one is spread over many tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join what is known of each group to its rows.

    ``rows`` have a place ``row``, and the rows of a group (one row of ``groups``) have the places
    ``first`` to ``last``.  Rows whose ``keys`` are null or have no group are left out.
    """
    pieces = groups.withColumn("piece", F.explode(F.expr(f"sequence(first div {PIECE}, last div {PIECE})")))
    return rows.withColumn("piece", F.expr(f"row div {PIECE}")).join(pieces, [*keys, "piece"]).drop("piece")


def runs(batch: pa.RecordBatch, n_keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut a batch where its first ``n_keys`` columns, integers without nulls, change."""
    if batch.num_rows:
        keys = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[:n_keys]])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield tuple(keys[:, start].tolist()), batch.slice(start, stop - start)


def digest_members(df: DataFrame, keys: list[str], member: str) -> DataFrame:
    """The ``keys`` (bigint) of each group and ``sha256``, the lower-case hex SHA-256 of its members'
    ids (bigint) in ascending order, joined by commas.

    Ids are first joined to longer texts wherever they lie, and then a group's texts are hashed one
    after the other, so no task holds more than a batch.
    """
    n, names = len(keys), ", ".join(f"{key} bigint" for key in keys)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*key, part.column(n)[0].as_py(), ",".join(map(str, part.column(n).to_pylist()))) for key, part in runs(batch, n)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], names=[*keys, "start", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            columns = zip(*((*key, state.hexdigest()) for key, state in done), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=[*keys, "sha256"])

        open_group: list = []
        for batch in batches:
            for key, part in runs(batch, n):
                texts = ",".join(part.column(n + 1).to_pylist())
                if open_group and open_group[-1][0] == key:
                    open_group[-1][1].update(b"," + texts.encode())
                else:
                    open_group.append((key, hashlib.sha256(texts.encode())))
            if len(open_group) > 1:
                yield rows(open_group[:-1])
                open_group = open_group[-1:]
        if open_group:
            yield rows(open_group)

    members = df.select(*keys, member).repartitionByRange(*keys, member).sortWithinPartitions(*keys, member)
    joined = members.mapInArrow(join, f"{names}, start bigint, ids string")
    return joined.repartition(*keys).sortWithinPartitions(*keys, "start").mapInArrow(digest, f"{names}, sha256 string")
