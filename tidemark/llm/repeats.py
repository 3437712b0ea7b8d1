"""Removing long passages that occur more than once, by merged Burrows-Wheeler transforms.

1. Of each 200 bytes, the 32 with the lowest hash are an anchor.  Equal passages choose equal
   anchors, so only texts around equal anchors need comparing: the context of an anchor is all bytes
   that share a 200-byte passage with it.
2. Equal contexts are counted, not compared: where one occurs twice, all of it is repeated.
3. Contexts that occur once but share their anchor with others are aligned at it and cut into
   eight-byte symbols.  Shards of them are transformed (for each column, the order of the rows by
   what follows) and merged: column by column, the interleaving of two shards is refined from that of
   the column after it, without sorting again.  Neighbours in the merged order with 24 common symbols
   form an interval, and passages in it are equal if the eight bytes around the symbols are.

Anchors that more contexts share than one task should hold are resolved by counting all passages
around them, which spreads over tasks and gives the same result.
"""

from __future__ import annotations

import math
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices, ragged
from tidemark.session import cut_lineage

LENGTH, GRAM, SYMBOL = 200, 32, 8
SIDE = LENGTH - GRAM  # bytes of context on each side of an anchor
SPAN = GRAM + 2 * SIDE
COLUMNS = SPAN // SYMBOL
INNER = LENGTH // SYMBOL - 1  # whole symbols in a passage that starts anywhere
SHARD, BUNDLE, FAMILY = 8192, 20_000, 50_000
SLICE_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
DOCUMENT = ["id", "print"]


@cache
def powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of all texts: the text's number, the position, and hashes of anchor and context."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    size = 1 << (len(data) + 1).bit_length()
    up, down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
    codes = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    # The minimum over each passage's grams; the position in the low half breaks ties to the right.
    low = np.uint64(0xFFFFFFFF)
    least, width, wanted = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64)), 1, SIDE + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    inside = ragged(starts[lengths >= LENGTH], lengths[lengths >= LENGTH] - LENGTH + 1)
    at = (low - (least[inside] & low)).astype(np.int64)
    at = at[np.diff(at, prepend=-1) != 0]
    text = np.searchsorted(ends, at, side="right")
    first, last = np.maximum(at - SIDE, starts[text]), np.minimum(at + GRAM + SIDE, ends[text])
    around = (sums[last] - sums[first]) * down[first] + (last - at).astype(np.uint64) * codes[0] + (at - first).astype(np.uint64) * codes[1]
    return text, at - starts[text], grams[at].view(np.int64), around.view(np.int64)


def anchor_worker():
    def work(batch: pa.RecordBatch) -> list:
        text, at, gram, around = find_anchors([(t or "").encode() for t in batch.column(2).to_pylist()])
        return [*(c.take(pa.array(text)) for c in batch.columns[:2]), at, gram, around]

    return work


def context_worker():
    """Cut out the contexts that are asked for: one row for each, padded where the text ends."""

    def work(batch: pa.RecordBatch) -> list:
        rows, contexts, bounds = [], [], []
        asked = batch.column(3).to_pylist()
        for row, (text, anchors) in enumerate(zip(batch.column(2).to_pylist(), asked, strict=True)):
            data = (text or "").encode()
            for anchor in anchors:
                start = anchor["at"] - SIDE
                piece = data[max(start, 0) : start + SPAN]
                lead = max(-start, 0)
                contexts.append(bytes(lead) + piece + bytes(SPAN - lead - len(piece)))
                bounds.append((lead, lead + len(piece)))
                rows.append((row, anchor["at"], anchor["gram"], anchor["n"]))
        row, at, gram, n = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        first, last = np.array(bounds, dtype=np.int64).reshape(-1, 2).T
        return [*(c.take(pa.array(row)) for c in batch.columns[:2]), *map(np.ascontiguousarray, (at, gram, n, first, last)), pa.array(contexts, pa.binary())]

    return work


def transform(symbols: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """For each column, ``rows`` in the order of their symbols from there on; last, as they are."""
    orders = [rows]
    for column in reversed(range(symbols.shape[1])):
        orders.append(orders[-1][np.argsort(symbols[orders[-1], column], kind="stable")])
    return orders[::-1]


def merge(symbols: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    """Merge the transforms of two shards by refining their interleaving from the last column on."""
    merged = [np.concatenate([left[-1], right[-1]])]
    place = np.zeros(len(symbols), dtype=np.int64)
    for column in reversed(range(symbols.shape[1])):
        # Within each shard, rows are already in order of (symbol, place in the column after it).
        place[merged[-1]] = np.arange(len(merged[-1]))
        a, b = (symbols[x[column], column] * len(symbols) + place[x[column]] for x in (left, right))
        to = np.searchsorted(a, b) + np.arange(len(b))
        both = np.empty(len(a) + len(b), dtype=np.int64)
        from_left = np.ones(len(both), dtype=bool)
        from_left[to] = False
        both[to], both[from_left] = right[column], left[column]
        merged.append(both)
    return merged[::-1]


def repeated_passages(contexts: np.ndarray, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passages in aligned contexts (row, byte) that another row also has, as (row, start).

    ``first`` and ``last`` bound the bytes that belong to the text; ``n`` says how often the row occurs.
    """
    symbols = np.unique(contexts.view("<u8"), return_inverse=True)[1].reshape(len(contexts), COLUMNS)
    shards = [transform(symbols, np.arange(i, min(i + SHARD, len(symbols)))) for i in range(0, len(symbols), SHARD)]
    while len(shards) > 1:
        shards = [reduce(lambda a, b: merge(symbols, a, b), shards[i : i + 2]) for i in range(0, len(shards), 2)]
    rows, starts = [], []
    for column in range(SIDE // SYMBOL + 1):
        order = shards[0][column]
        part = symbols[order, column : column + INNER]
        new = np.concatenate([[True], (part[1:] != part[:-1]).any(axis=1)])
        interval = np.cumsum(new) - 1
        several = np.bincount(interval)[interval] > 1
        order, interval = order[several], interval[several]
        begin = column * SYMBOL
        for before in range(min(SYMBOL, begin + 1)):
            start = begin - before
            inside = (first[order] <= start) & (last[order] >= start + LENGTH)
            row, group = order[inside], interval[inside]
            rest = np.concatenate([contexts[row, start:begin], contexts[row, begin + INNER * SYMBOL : start + LENGTH]], axis=1)
            key = np.ascontiguousarray(rest).view("<u8").ravel()
            sort = np.lexsort((key, group))
            row, group, key = row[sort], group[sort], key[sort]
            same = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])[: len(row)]) - 1
            found = row[np.bincount(same, weights=n[row])[same] > 1] if len(row) else row
            rows.append(found)
            starts.append(np.full(len(found), start))
    return np.concatenate(rows), np.concatenate(starts)


def resolve(table: pa.Table) -> pa.Table:
    """The repeated stretches of the contexts of whole families."""
    contexts = np.frombuffer(b"".join(table["context"].to_pylist()), dtype=np.uint8).reshape(-1, SPAN)
    n, at = table["n"].to_numpy(), table["at"].to_numpy()
    row, start = repeated_passages(contexts, table["first"].to_numpy(), table["last"].to_numpy(), n)
    once = n[row] == 1
    row, start = row[once], start[once]
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    # Passages that touch or overlap are one stretch.
    opens = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > start[:-1] + LENGTH)])[: len(row)]
    closes = np.concatenate([opens[1:], [True]])[: len(row)]
    which = row[opens]
    move = at[which] - SIDE
    return pa.table({**{name: table[name].take(pa.array(which)) for name in DOCUMENT}, "start": start[opens] + move, "stop": start[closes] + LENGTH + move})


def stretches(texts: DataFrame, family: int = FAMILY) -> DataFrame:
    """All repeated stretches (``start``, ``stop``) of ``texts`` (``id``, ``print``, ``text``, ``row``)."""
    anchors = map_slices(texts.select(*DOCUMENT, "text"), "id bigint, print bigint, at bigint, gram bigint, around bigint", anchor_worker, SLICE_BYTES)
    anchors = cut_lineage(anchors, "anchors")
    shared = anchors.join(anchors.groupBy("gram").count().where("count > 1").select("gram"), "gram")
    shared = cut_lineage(shared, "shared-anchors")
    contexts = shared.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct(*DOCUMENT, "at")).alias("one"))
    families = contexts.groupBy("gram").agg(F.count("*").alias("size"), F.count_if(F.col("n") == 1).alias("single")).where("size > 1 AND single > 0")
    # A whole context's ends may lie outside the text; they are cut off when stretches are applied.
    copied = shared.join(contexts.where("n > 1").select("gram", "around"), ["gram", "around"])
    copied = copied.select(*DOCUMENT, (F.col("at") - SIDE).alias("start"), (F.col("at") + GRAM + SIDE).alias("stop"))
    compared = cut_lineage(contexts.join(families, "gram").select("gram", "n", "one.*", "size"), "compared-contexts")
    total, large = compared.agg(F.count("*"), F.count_if(F.col("size") > family)).first()
    bundle = F.pmod(F.xxhash64("gram"), F.lit(math.ceil(total / BUNDLE) or 1))
    small = cut_contexts(texts, compared.where(F.col("size") <= family)).withColumn("bundle", bundle)
    found = copied.union(small.groupBy("bundle").applyInArrow(resolve, "id bigint, print bigint, start bigint, stop bigint"))
    return found.union(counted(cut_contexts(texts, compared.where(F.col("size") > family)))) if large else found


def cut_contexts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted contexts, one row for each.

    ``row`` is read too, so this join shuffles the same columns as the final one and Spark does it once.
    """
    asked = wanted.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("at", "gram", "n")).alias("asked"))
    fields = "id bigint, print bigint, at bigint, gram bigint, n bigint, first bigint, last bigint, context binary"
    return map_slices(texts.join(asked, DOCUMENT).select(*DOCUMENT, "text", "asked", "row"), fields, context_worker)


def counted(contexts: DataFrame) -> DataFrame:
    """The repeated passages of contexts, found by counting every passage by its digest."""
    start = F.explode(F.sequence(F.col("first"), F.col("last") - LENGTH)).alias("start")
    passages = contexts.select(*DOCUMENT, "at", "gram", "n", "context", start)
    passages = passages.withColumn("passage", F.md5(F.substring("context", F.col("start") + 1, F.lit(LENGTH)))).drop("context")
    repeated = passages.groupBy("gram", "start", "passage").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    begin = F.col("at") - SIDE + F.col("start")
    return passages.join(repeated, ["gram", "start", "passage"]).select(*DOCUMENT, begin.alias("start"), (begin + LENGTH).alias("stop"))


def widened(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """A stretch with all bytes of the characters that it begins and ends in."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def removal_worker(characters: bool = False):
    """Cut the stretches out of each text: the merged stretches and the bytes that stay."""

    def work(batch: pa.RecordBatch) -> list:
        spans, kept = [], []
        for text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data, merged = (text or "").encode(), []
            cuts = [(max(x["start"], 0), min(x["stop"], len(data))) for x in found or ()]
            for s in sorted(widened(data, *c) for c in cuts) if characters else sorted(cuts):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append([*s])
            ends = [0, *(e for s in merged for e in s), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return [*batch.columns[2:], pa.array(spans, kind), pa.array(kept, pa.binary())]

    return work


def remove_repeats(df: DataFrame, columns: tuple[str, ...] = ("doc_id",), key: str = "doc_id", text: str = "text", family: int = FAMILY, characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a 200-byte passage which also starts anywhere else.

    Returns ``columns`` of each row, ``removed`` (the longest removed stretches, ``start`` and ``stop``
    in bytes) and ``kept``, the UTF-8 bytes that stay.  A stretch may begin or end inside a character;
    with ``characters`` it takes in the whole character.
    All copies of a passage go, overlapping ones in one text too, and passages never cross texts.
    Null texts are empty; repeated rows are copies of each other; null ids are allowed.
    """
    # Rows with the same id and text have the same stretches, so this pair may stand for a row.
    document = [F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("id"), F.xxhash64(F.col(text)).alias("print")]
    texts = df.select(*document, F.col(text).alias("text"), F.struct(*columns).alias("row"))
    found = stretches(texts, family).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    joined = texts.join(found, DOCUMENT, "left").select("text", "found", "row.*")
    fields = ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in columns)
    return map_slices(joined, f"{fields}, removed array<struct<start:bigint,stop:bigint>>, kept binary", lambda: removal_worker(characters))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how much of it repeats elsewhere and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
