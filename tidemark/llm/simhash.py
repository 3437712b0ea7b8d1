"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles.  Two
fingerprints that differ in at most three bits differ in at most one bit of one of their halves.  So
each half is looked up in a table of halves with its Hamming ball of radius one, and the pairs found
are verified on all 64 bits.  Of two halves one bit apart, exactly one has an odd number of ones:
only that one lists its neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices
from tidemark.llm.components import connected_components
from tidemark.session import cut_lineage

SEED = 42
# The five multipliers of XXH64.
P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
# Small slices keep the hashing in the processor's cache.
SLICE_BYTES = 1_000_000


def rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 of many byte ranges of ``data``: all ranges under 32 bytes together, the others one by one."""
    out = np.empty(len(starts), dtype=np.uint64)
    for i in np.flatnonzero(lengths >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]], seed=SEED)
    short = np.flatnonzero(lengths < 32)
    if not len(short):
        return out
    padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
    words = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    at, left = starts[short], lengths[short]
    h = np.uint64(SEED) + P5 + left.astype(np.uint64)
    for _ in range(3):
        go = np.flatnonzero(left >= 8)
        h[go] = rotate(h[go] ^ (rotate(words[at[go]] * P2, 31) * P1), 27) * P1 + P4
        at[go] += 8
        left[go] -= 8
    go = np.flatnonzero(left >= 4)
    h[go] = rotate(h[go] ^ ((words[at[go]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at[go] += 4
    left[go] -= 4
    for _ in range(3):
        go = np.flatnonzero(left > 0)
        h[go] = rotate(h[go] ^ (padded[at[go]] * P5), 11) * P1
        at[go] += 1
        left[go] -= 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    out[short] = h ^ (h >> np.uint64(32))
    return out


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """The SimHash of each text, as signed 64-bit integers; 0 for texts without words."""
    # Only ASCII letters are lower-cased, and only ASCII white space separates words.
    words = [text.encode().lower().split() for text in texts]
    data = b" ".join(b" ".join(w) for w in words if w)
    out = np.zeros(len(texts), dtype=np.int64)
    if not data:
        return out
    ends = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    filled = np.flatnonzero(counts)
    counts = counts[filled]
    shingles = np.maximum(counts - shingle + 1, 1)
    bounds = np.cumsum(shingles) - shingles
    first = np.repeat(np.cumsum(counts) - counts - bounds, shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(counts, shingle) - 1, shingles)
    hashes = hash_ranges(data, starts[first], ends[last] - starts[first])
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.stack([bits[a : a + n].sum(axis=0, dtype=np.uint32) for a, n in zip(bounds, shingles, strict=True)])
    out[filled] = np.packbits(2 * ones > shingles[:, None], axis=1).view(">i8").ravel()
    return out


def fingerprint(df: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The SimHash of every whole text: ``doc_id`` and ``bits``.  A text with fewer words than a
    shingle is one shingle; null, empty and blank texts have no bit set."""

    def make_worker():
        return lambda batch: [batch.column(0), pa.array(fingerprints([t or "" for t in batch.column(1).to_pylist()], shingle))]

    return map_slices(df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id bigint, bits bigint", make_worker, SLICE_BYTES)


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs of fingerprints (``node``, ``bits``; one row for each fingerprint) at most ``distance``
    bits apart: ``a`` and ``b``.  A pair may be found by both halves."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with balls of radius one find distances up to 3")
    halves = F.array(F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(0xFFFFFFFF))
    table = prints.select("node", "bits", F.posexplode(halves).alias("half", "value"))
    near = F.expr("if(bit_count(value) % 2 = 1, transform(sequence(0, 31), i -> value ^ shiftleft(1L, i)), array())")
    probes = table.select("node", "bits", "half", F.col("value").alias("own"), F.explode(F.concat(F.array("value"), near)).alias("value"))
    found = probes.alias("p").join(table.alias("t"), ["half", "value"])
    once = F.expr("p.own <> value OR p.bits < t.bits")
    return found.where(once & (F.bit_count(F.expr("p.bits ^ t.bits")) <= distance)).select(F.col("p.node").alias("a"), F.col("t.node").alias("b"))


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group.  Equal fingerprints are compared once, so groups
    of exact copies cost no pairs.  Texts without words form a group of their own kind (no bit set),
    linked like any other.  A repeated row is returned as often as it occurs.  Rows with a null id
    take the group of their fingerprint; it is null if no row with an id has that fingerprint.
    """
    prints = cut_lineage(fingerprint(df, shingle, key, text), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    pairs = links(nodes.where("node IS NOT NULL"), distance)
    groups = connected_components(pairs)
    labelled = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labelled, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates, by three-word shingles and at most
    three differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
