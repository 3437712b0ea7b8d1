"""A Merkle manifest of a dataset: one digest that vouches for every row, with a proof for each.

Each group of rows (say, a source) has a tree over its rows' digests, in which every three neighbours
are hashed into one, and the groups' roots have a tree of the same kind.  Trees are cut into blocks,
aligned subtrees of up to 729 leaves, and the blocks' roots are the leaves of the next blocks, so a
tree of any size takes a few rounds of small, independent tasks.

A block stores its nodes in the van Emde Boas layout: the upper half of its levels first, then each
subtree below it, every part laid out in the same way.  The way from a leaf to the root thus stays
within few stretches of memory, whatever the size of a cache line.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import join_groups
from tidemark.operators.sequence import number_rows
from tidemark.session import cut_lineage

FAN = 3
BLOCK_LEVELS = 7
BLOCK = FAN ** (BLOCK_LEVELS - 1)
# A digest is stored as hex text, and that is also what is hashed.
WIDTH = 64

BLOCKS = "tree bigint, block bigint, count bigint, levels int, nodes binary"


def hashed(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def tree_size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where the ``place``-th nodes at ``depth`` (the root's is 0) of a tree with ``levels`` levels stand."""
    if levels == 1:
        return np.zeros_like(place)
    top = levels // 2
    if depth < top:
        return address(depth, place, top)
    below = FAN ** (depth - top)
    return tree_size(top) + place // below * tree_size(levels - top) + address(depth - top, place % below, levels - top)


def build_block(digests: np.ndarray, levels: int) -> np.ndarray:
    """The nodes over a block's leaves, in storage order; missing ones are empty."""
    nodes = np.zeros(tree_size(levels), dtype=f"S{WIDTH}")
    nodes[address(levels - 1, np.arange(len(digests)), levels)] = digests
    n = len(digests)
    for depth in range(levels - 2, -1, -1):
        n = -(-n // FAN)
        # Missing children are empty texts and add nothing to what is hashed.
        children = nodes[address(depth + 1, np.arange(FAN * n), levels)].reshape(n, FAN).tolist()
        nodes[address(depth, np.arange(n), levels)] = [hashed(b"".join(run)) for run in children]
    return nodes


def block_paths(nodes: bytes, levels: int, places: np.ndarray) -> list[str]:
    """The steps from each leaf to its block's root: the nodes hashed together, with ``*`` in place of
    the own one, and a slash between steps."""
    stored = np.frombuffer(nodes, dtype=f"S{WIDTH}")
    steps = []
    for depth in range(levels - 1, 0, -1):
        runs = stored[address(depth, (places // FAN * FAN)[:, None] + np.arange(FAN), levels)]
        runs[np.arange(len(places)), places % FAN] = b"*"
        steps.append([b"".join(run).decode() for run in runs.tolist()])
        places = places // FAN
    return ["/".join(path) for path in zip(*steps, strict=True)] if steps else [""] * len(places)


def join_steps(first: str, then: str) -> str:
    return f"{first}/{then}" if first and then else first or then


def fold(digest: str, path: str) -> str:
    """The root that a leaf and its path lead to."""
    return reduce(lambda own, step: hashed(step.replace("*", own).encode()).decode(), path.split("/") if path else [], digest)


def build(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest first.  ``leaves`` has ``tree``, ``place`` (from 0), ``count`` (the
    tree's leaves) and ``digest``.  A block whose ``count`` is 1 is its tree's top."""

    def make(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        count, levels = rows["count"][0].as_py(), 1
        while levels < BLOCK_LEVELS and FAN ** (levels - 1) < count:
            levels += 1
        nodes = build_block(np.array(rows["digest"].to_pylist(), dtype=f"S{WIDTH}"), levels)
        out = [[key[0].as_py()], [key[1].as_py()], [-(-count // BLOCK)], [levels], [nodes.tobytes()]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["tree", "block", "count", "levels", "nodes"])

    levels = []
    while True:
        dealt = leaves.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "place", "count", "digest")
        levels.append(cut_lineage(dealt.groupBy("tree", "block").applyInArrow(make, BLOCKS), "blocks"))
        leaves = levels[-1].where("count > 1").select("tree", F.col("block").alias("place"), "count", root_of_block())
        if leaves.isEmpty():
            return levels


def root_of_block() -> Column:
    return F.substring("nodes", 1, WIDTH).cast("string").alias("digest")


def roots(levels: list[DataFrame]) -> DataFrame:
    """Each tree's root: ``tree`` and ``digest``."""
    return reduce(DataFrame.union, (blocks.where("count = 1").select("tree", root_of_block()) for blocks in levels))


def lowest_blocks(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with ``rest``, the steps from their roots on, and ``subroot``, their tree's root.

    ``above`` has both for each ``tree``.
    """

    def paths(batches):
        for batch in batches:
            for row in batch.to_pylist():
                places = np.flatnonzero(np.frombuffer(row["nodes"], dtype=f"S{WIDTH}")[address(row["levels"] - 1, np.arange(FAN ** (row["levels"] - 1)), row["levels"])])
                rest = [join_steps(path, row["rest"]) for path in block_paths(row["nodes"], row["levels"], places)]
                same = [pa.array([row[c]] * len(places)) for c in ("tree", "subroot")]
                yield pa.RecordBatch.from_arrays([same[0], pa.array(places + BLOCK * row["block"]), pa.array(rest), same[1]], names=["tree", "block", "rest", "subroot"])

    known = None
    for blocks in reversed(levels):
        found = blocks.where("count = 1").join(above, "tree")
        if known is not None:
            found = found.unionByName(blocks.where("count > 1").join(known, ["tree", "block"]))
        known = found.mapInArrow(paths, "tree bigint, block bigint, rest string, subroot string")
    return found


def leaf(columns: list[str | Column]) -> Column:
    """A row's digest: the SHA-256 of its values as text, each led by its length in bytes and a colon;
    a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)).cast("binary"), 256)


def prove(leaves: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Build the manifest of ``leaves`` and check a copy of each row against it.

    ``leaves`` has the ``group``, the ``key``, the row's digest ``leaf`` and ``copy``, the digest of the
    row as it was received (see :func:`leaf`).  Groups are in the order of their UTF-8 bytes, the null
    one first; rows are in order of key (null first), then digest, and repeated rows are leaves of
    their own.

    Returns for each row the key, ``leaf``, ``subroot`` (its group's), ``root``, ``path`` (the steps from the
    leaf to the root, which prove that the row belongs to the dataset), ``folded_root``, to which the copy
    leads, and ``verified``, whether that is the root.  No rows give no rows.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(key).alias("key"), "leaf", "copy")
    # Written first: sorting reads its input twice, and the digests have read all texts.
    rows = number_rows(cut_lineage(named, "digests"), ["group", "key", "leaf"], "row")
    groups = rows.groupBy("group").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    placed = join_groups(rows, groups, ["group"]).select(
        F.col("first").alias("tree"), F.expr("row - first").alias("place"), F.expr("last - first + 1").alias("count"), "key", "leaf", "copy"
    )
    placed = cut_lineage(placed, "leaves")
    levels = build(placed.withColumnRenamed("leaf", "digest"))

    subroots = cut_lineage(number_rows(roots(levels).withColumnRenamed("tree", "member"), ["member"], "row"), "subroots")
    upper = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.expr("row - 1").alias("place"), F.lit(subroots.count()).cast("bigint").alias("count"), "digest")
    upper_levels = build(upper)
    root = (roots(upper_levels).first() or [None, None])[1]

    top = roots(upper_levels).select("tree", F.lit("").alias("rest"), F.col("digest").alias("subroot"))

    def finish(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        places = rows["place"].to_numpy() % BLOCK
        paths = [join_steps(path, block["rest"]) for path in block_paths(block["nodes"], block["levels"], places)]
        folded = [fold(copy, path) for copy, path in zip(rows["copy"].to_pylist(), paths, strict=True)]
        same = pa.array([block["subroot"]] * len(rows), pa.string())
        return pa.table({"key": rows["key"], "leaf": rows["leaf"], "subroot": same, "path": pa.array(paths, pa.string()), "folded_root": pa.array(folded, pa.string())})

    def attach(rows: DataFrame, blocks: DataFrame, schema: str) -> DataFrame:
        dealt = rows.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
        return dealt.cogroup(blocks.groupBy("tree", "block")).applyInArrow(finish, schema)

    texts = "leaf string, subroot string, path string, folded_root string"
    upper_rows = upper.join(subroots.select(F.expr("row - 1").alias("place"), F.col("member").alias("key")), "place").select("tree", "place", "key", F.col("digest").alias("leaf"), F.col("digest").alias("copy"))
    above = attach(upper_rows, lowest_blocks(upper_levels, top), f"key bigint, {texts}").select(F.col("key").alias("tree"), F.col("path").alias("rest"), F.col("leaf").alias("subroot"))
    kind = placed.schema["key"].dataType.simpleString()
    proved = attach(placed, lowest_blocks(levels, cut_lineage(above, "subroots")), f"key {kind}, {texts}")
    return proved.select(F.col("key").alias(key), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "path", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
