"""Packing documents into training sequences of several permitted lengths by best fit.

Documents are placed longest first, each into the open sequence that it fills best.  Where none has
room, a new one is opened at the permitted length with the least cost per token it can expect to
hold; in the end each sequence shrinks to the shortest permitted length that holds its contents.
Tasks pack their own rows in pools of bounded size, so nothing is shuffled; each pool leaves at most
a few sequences with much room.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices

LENGTHS = (2048, 4096, 8192, 16384)
POOL = 50_000
POOL_BYTES = 32_000_000
ROWS = 500
SCHEMA = "capacity int, used int, pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>"


def step_cost(length: int) -> float:
    """The cost of training on one sequence: linear layers, attention, which grows with the square of
    the length, and a fixed share for each sequence."""
    return length + length * length / 65_536 + 64


def pack(lengths: Sequence[int], permitted: Sequence[int], cost: Callable[[int], float] = step_cost) -> tuple[list[list[int]], list[int]]:
    """Pack pieces of the given lengths: the pieces of each sequence, and each sequence's length.

    No piece may be longer than the longest permitted length.  Equal lengths keep their order.
    """
    permitted = sorted(permitted)
    order = np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist()
    rising = [lengths[i] for i in reversed(order)]
    total = np.concatenate([[0], np.cumsum(rising)]).tolist()
    contents: list[list[int]] = []
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []  # rooms that some open sequence has, rising

    for done, piece in enumerate(order):
        length = lengths[piece]
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            contents[sequence].append(piece)
        else:
            left = len(order) - done - 1  # the pieces still to come are the shortest ones

            def rate(size: int, length: int = length, left: int = left) -> float:
                fill = total[min(left, bisect_right(rising, size - length))]
                return cost(size) / max(1, length + min(size - length, fill))

            room = min((size for size in permitted if size >= length), key=rate)
            sequence = len(contents)
            contents.append([piece])
        if room := room - length:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append(sequence)
    used = [sum(lengths[i] for i in pieces) for pieces in contents]
    return contents, [permitted[bisect_left(permitted, u)] for u in used]


def pack_documents(df: DataFrame, length: str, permitted: Sequence[int] = LENGTHS, key: str = "doc_id", content: str | None = None) -> DataFrame:
    """Pack all documents into sequences: ``capacity``, ``used`` and ``pieces`` (``doc_id``,
    ``start`` and ``length`` of each), one row for each sequence.

    ``length`` is an SQL expression for a document's length.  Documents longer than the longest
    permitted length are cut into pieces of that length and a rest.  Every unit of every document
    is in exactly one piece; documents of null or no length need no place.  Repeated rows are packed
    as often as they occur, null ids are kept, and an empty table gives no sequences.

    ``content`` may be an SQL expression for a document's bytes, ``length`` of them.  Each sequence then
    also has its ``data``, the bytes of its pieces one after the other, ready to be trained on.
    """
    longest = max(permitted)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[int], list]]:
        ids, sizes, texts, held = [], [], [], 0
        for whole in batches:
            # Slices keep a task's memory bounded where bytes come along.
            for batch in slices(whole, POOL_BYTES):
                ids += batch.column(0).to_pylist()
                sizes += batch.column(1).to_pylist()
                if content:
                    texts += batch.column(2).to_pylist()
                    held += batch.column(2).nbytes
                if len(ids) >= POOL or held >= POOL_BYTES:
                    yield ids, sizes, texts
                    ids, sizes, texts, held = [], [], [], 0
        yield ids, sizes, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
        for ids, sizes, texts in pooled(batches):
            pieces = [(row, start, min(longest, size - start)) for row, size in enumerate(sizes) for start in range(0, size, longest)]
            contents, capacity = pack([p[2] for p in pieces], permitted)
            step = ROWS if content else max(1, len(contents))
            for at in range(0, len(contents), step):
                chosen = [[pieces[i] for i in c] for c in contents[at : at + step]]
                rows = [[{"doc_id": ids[row], "start": start, "length": n} for row, start, n in c] for c in chosen]
                used = [sum(n for _, _, n in c) for c in chosen]
                columns = [pa.array(capacity[at : at + step], pa.int32()), pa.array(used, pa.int32()), pa.array(rows, kind)]
                if content:
                    columns.append(pa.array([b"".join(texts[row][start : start + n] for row, start, n in c) for c in chosen], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["capacity", "used", "pieces", "data"][: len(columns)])

    sized = df.select(F.col(key).cast("long"), F.coalesce(F.expr(length).cast("long"), F.lit(0)), *([F.expr(content)] if content else []))
    return sized.mapInArrow(run, SCHEMA + (", data binary" if content else ""))


def pack_texts(df: DataFrame, permitted: Sequence[int] = LENGTHS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack texts for a byte-level model: UTF-8, each text followed by one zero byte as its end mark.  Null
    and empty texts are left out.  See :func:`pack_documents`."""
    return pack_documents(df.where(F.col(text) != ""), f"octet_length(`{text}`) + 1", permitted, key, f"concat(CAST(`{text}` AS BINARY), X'00')")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for a byte-level model."""
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
