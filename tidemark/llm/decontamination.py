"""Finds benchmark passages in documents, by winnowing.

A window is ten consecutive words of an item (a shorter item is one window).  Of the half-as-long
word sequences in a window, the one with the smallest hash is its fingerprint.  Equal windows have
equal fingerprints wherever they stand, so every shared span of a window's length is found by joining
the documents' fingerprints with the items'.  A hit is then extended: the windows around it are looked
up, and all their words count as hit.

The items' windows are dealt into blocks of bounded size.  Each task holds one block at a time and
streams its documents past it, so documents are never shuffled, however large they or the benchmark are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices, ragged
from tidemark.llm.simhash import hash_ranges
from tidemark.session import cut_lineage

WINDOW = 10
# Rows (window, item) that a task holds at a time; they take some 40 MB.
BLOCK_ROWS = 1_000_000
SLICE_BYTES = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Bytes of words: digits, letters (in lower case) and all of non-ASCII characters; others separate words.
WORD_BYTES = np.full(256, 32, dtype=np.uint8)
WORD_BYTES[128:] = np.arange(128, 256)
for run in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"):
    WORD_BYTES[list(run)] = list(run)
    WORD_BYTES[list(run.upper())] = list(run)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and the number of words of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = WORD_BYTES[np.frombuffer(raw, dtype=np.uint8)[ends[0] : ends[-1]]] if raw else np.zeros(0, dtype=np.uint8)
    bounds = ends - ends[0]
    filled = np.append(data != 32, False)
    before = np.append(False, filled[:-1])
    edge = np.zeros(len(filled), dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(filled & (~before | edge))
    stops = np.flatnonzero(before & (~filled | edge))
    counts = np.diff(np.searchsorted(starts, bounds))
    return hash_ranges(data.tobytes(), starts, stops - starts), counts


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on."""
    out = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(29))) * FACTOR + words[i : i + len(out)]
    return out


def winnow(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window of ``size`` words from each word on: where its fingerprint begins, and the hashes
    of the short sequences, by which fingerprints are compared."""
    short = (size + 1) // 2
    hashes = sequences(words, short)
    n = max(len(words) - size + 1, 0)
    at = np.arange(n)
    for i in range(1, size - short + 1):
        at = np.where(hashes[i : i + n] < hashes[at], np.arange(i, i + n), at)
    return at, hashes


def in_one_text(counts: np.ndarray, size: int) -> np.ndarray:
    """The first words of all windows of ``size`` words that lie in one text."""
    return ragged(np.cumsum(counts) - counts, np.maximum(counts - size + 1, 0))


def item_windows(items: DataFrame, size: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: its length ``size``, its hash ``window``, the hash ``print`` of its
    fingerprint, and ``item_id``."""

    def make_worker() -> Callable:
        def work(batch: pa.RecordBatch) -> list:
            words, counts = hash_words(batch.column(1))
            first, lengths = np.cumsum(counts) - counts, np.minimum(counts, size)
            found = []
            for length in np.unique(lengths[lengths > 0]).tolist():
                texts = np.flatnonzero(lengths == length)
                starts = ragged(first[texts], counts[texts] - length + 1)
                at, hashes = winnow(words, length)
                owner = np.repeat(texts, counts[texts] - length + 1)
                found.append((np.full(len(starts), length), sequences(words, length)[starts].view(np.int64), hashes[at[starts]].view(np.int64), owner))
            sizes, windows, prints, owners = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, dtype=np.int64)] * 4
            return [sizes, windows, prints, batch.column(0).take(pa.array(owners))]

        return work

    schema = "size bigint, window bigint, print bigint, item_id bigint"
    return map_slices(items.select(F.col(key).cast("bigint").alias("item_id"), F.col(text).alias("text")), schema, make_worker, SLICE_BYTES)


class Block:
    """A bounded number of item windows, by length, for looking up."""

    def __init__(self, rows: pa.Table):
        sizes, windows, prints = (rows[c].to_numpy() for c in ("size", "window", "print"))
        ids = rows["item_id"]
        self.tables = {}
        for size in np.unique(sizes).tolist():
            chosen = np.flatnonzero(sizes == size)
            chosen = chosen[np.argsort(windows[chosen].view(np.uint64), kind="stable")]
            known, first, counts = np.unique(windows[chosen].view(np.uint64), return_index=True, return_counts=True)
            items = pc.fill_null(ids.take(pa.array(chosen)), -1).to_numpy()
            named = ids.take(pa.array(chosen)).is_valid().to_numpy()
            self.tables[size] = (np.unique(prints[chosen].view(np.uint64)), known, first, counts, items, named)

    @staticmethod
    def places(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``values`` stand in the sorted ``table``, and where."""
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        found = np.flatnonzero(table[at] == values)
        return found, at[found]

    def search(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, tuple]]:
        """For each window length: the first words of the windows found, and which windows they are."""
        for size, (prints, known, *rest) in self.tables.items():
            starts = in_one_text(counts, size)
            at, hashes = winnow(words, size)
            hit = np.zeros(len(hashes), dtype=bool)
            chosen = np.unique(at[starts])
            hit[chosen[self.places(prints, hashes[chosen])[0]]] = True
            # Only windows whose own fingerprint was hit are looked up.
            starts = starts[hit[at[starts]]]
            found, which = self.places(known, sequences(words, size)[starts])
            yield starts[found], which, size, tuple(rest)


def search_worker(block: Block, pass_text: bool) -> Callable:
    """Adds a block's hits to those found so far: (doc_id, text, spans, item_ids) to the same with the
    number of words; ``spans`` are pairs of word numbers, one after the other."""

    def work(batch: pa.RecordBatch) -> list:
        words, counts = hash_words(batch.column("text"))
        bounds = np.append(0, np.cumsum(counts))
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for text, spans in enumerate(batch.column("spans").to_pylist()):
            np.add.at(edges, bounds[text] + np.array(spans, dtype=np.int64), np.resize([1, -1], len(spans)))
        items = [set(known) for known in batch.column("item_ids").to_pylist()]
        for starts, which, size, (first, lists, ids, named) in block.search(words, counts):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + size, -1)
            owners = np.searchsorted(bounds, starts, side="right") - 1
            cuts = np.flatnonzero(np.diff(owners, prepend=-1))
            for cut, stop in zip(cuts, np.append(cuts, len(which))[1:], strict=True):
                windows = which[cut:stop]
                at = ragged(first[np.unique(windows)], lists[np.unique(windows)])
                items[owners[cut]].update(ids[at[named[at]]].tolist())
        covered = np.cumsum(edges[:-1]) > 0
        inside = np.append(covered, False)
        edge = np.zeros(len(words) + 1, dtype=bool)
        edge[bounds] = True
        before = np.append(False, covered)
        begins = np.flatnonzero(inside & (~before | edge))
        ends = np.flatnonzero(before & (~inside | edge))
        owners = np.searchsorted(bounds, begins, side="right") - 1
        pairs = np.stack([begins, ends], axis=1) - bounds[owners][:, None]
        spans = pa.ListArray.from_arrays(np.append(0, np.cumsum(2 * np.bincount(owners, minlength=len(counts)))).astype(np.int32), pa.array(pairs.ravel()))
        text = [batch.column("text")] if pass_text else []
        return [batch.column("doc_id"), *text, spans, pa.array(map(sorted, items), pa.list_(pa.int64())), counts]

    return work


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Which words of each document stand in a window of an item.

    ``items`` has ``item_id`` and ``text``.  Letters A to Z count as lower-case; words are runs of ASCII
    letters, digits and non-ASCII characters.  Returns one row for each input row: ``doc_id``,
    ``n_words``, ``spans`` (start and end of each run of hit words: array of structs; the end is not hit)
    and ``item_ids`` (ascending; items with the same id are one).  Null and empty texts have no words, a
    null document id stays null, and items without an id mark words but aren't listed.  Without items,
    nothing is hit.  Words are compared by 64-bit hashes, of the fingerprint and of the whole window.
    """
    windows = cut_lineage(item_windows(items, size, text="text").distinct(), "windows")
    n_blocks = max(1, -(-windows.count() // block_rows))
    found = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), *(F.array().cast("array<bigint>").alias(c) for c in ("spans", "item_ids")))
    for number in range(n_blocks):
        # A bounded part of the windows, whatever their number.
        part = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(n_blocks)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(Block(part.toArrow()))
        last = number == n_blocks - 1
        schema = "doc_id bigint, " + ("" if last else "text string, ") + "spans array<bigint>, item_ids array<bigint>, n_words bigint"
        found = map_slices(found, schema, lambda shared=shared, last=last: search_worker(shared.value, not last), SLICE_BYTES)
        if not last:
            found = cut_lineage(found.drop("n_words"), "searched")
    pairs = F.expr("transform(sequence(1, size(spans) div 2), i -> struct(spans[2 * i - 2] AS start, spans[2 * i - 1] AS end))")
    none = F.expr("cast(array() AS array<struct<start: bigint, end: bigint>>)")
    return found.select("doc_id", "n_words", F.when(F.size("spans") > 0, pairs).otherwise(none).alias("spans"), "item_ids")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and in which of its items."""
    found = contamination(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    digest = F.sha2(listed.cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"), digest, (n_hit > 0).alias("contaminated"))
