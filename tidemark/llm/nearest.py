"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

A vector's code is the sign of each coordinate after a fixed random rotation, packed into bits, with
one correction scalar: the inner product of the unit vector and its code.  Code and scalar give an
unbiased estimate of the inner product with any query and a bound on its error.  Only vectors whose
upper bound reaches the exact score of k good ones are scored exactly.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a group of its own.
Equal vectors are searched once: of their ids, only the smallest k + 1 can be among k neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices
from tidemark.session import cut_lineage

# Vectors are turned within a space of this many times their dimensions: more bits, finer estimates.
BITS = 8
# The error bound in standard deviations of the estimate, about.
WIDTH = 2.2
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
# Queries estimated at once, which bounds a task's memory.
STRIP = 128


def rotation(dimension: int) -> np.ndarray:
    """The random rotation of a dimension into the larger space, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((BITS * dimension, dimension)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def make_coder():
    """Worker that adds the packed code and the correction scalar to (node, vector) rows."""
    rotations: dict[int, np.ndarray] = {}

    def work(batch: pa.RecordBatch) -> list:
        codes, scales = [], []
        for vector in batch.column(1).to_pylist():
            v = np.array(vector, dtype=np.float64)
            turn = rotations.get(len(v))
            if turn is None:
                turn = rotations[len(v)] = rotation(len(v))
            turned = turn @ (v / np.linalg.norm(v))
            codes.append(np.packbits(turned > 0).tobytes())
            scales.append(float(np.abs(turned).sum() / math.sqrt(len(turned))))
        return [*batch.columns, pa.array(codes, pa.binary()), pa.array(scales, pa.float64())]

    return work


def search_block(k: int):
    """The best ``k`` vectors of a block for each query of a block."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {"query": [], "node": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            q, v = matrix(queries["vector"]).astype(np.float64), matrix(vectors["vector"]).astype(np.float64)
            size = BITS * v.shape[1]
            packed = np.frombuffer(b"".join(vectors["code"].to_pylist()), dtype=np.uint8).reshape(len(v), -1)
            signs = np.unpackbits(packed, axis=1)[:, :size].astype(np.float32) * 2 - 1
            scale, length = vectors["scale"].to_numpy(), np.linalg.norm(v, axis=1)
            factor = (length / scale / math.sqrt(size)).astype(np.float32)
            error = (length * np.sqrt(np.maximum(1 - scale**2, 0)) / scale * WIDTH / math.sqrt(max(size - 1, 1))).astype(np.float32)
            query_ids, nodes = queries["node"].to_numpy(), vectors["node"].to_numpy()
            turned = (q @ rotation(v.shape[1]).T).astype(np.float32)
            for start in range(0, len(q), STRIP):
                strip = slice(start, start + STRIP)
                estimate = (turned[strip] @ signs.T) * factor
                upper = estimate + np.linalg.norm(q[strip], axis=1).astype(np.float32)[:, None] * error
                # The k vectors with the largest estimates give a score that the k-th best one reaches.
                guess = np.argpartition(estimate, -min(k, len(v)), axis=1)[:, -k:]
                least = np.einsum("ij,ikj->ik", q[strip], v[guess]).min(axis=1) if len(v) > k else np.full(len(estimate), -np.inf)
                row, column = np.nonzero(upper >= least[:, None].astype(np.float32) - 1e-6)
                score = np.concatenate([np.einsum("ij,ij->i", q[start + row[i : i + 8192]], v[column[i : i + 8192]]) for i in range(0, len(row), 8192)])
                order = np.lexsort((nodes[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                first = np.searchsorted(row, row)
                best = np.arange(len(row)) - first < k
                found["query"].append(query_ids[start + row[best]])
                found["node"].append(nodes[column[best]])
                found["score"].append(score[best])
        empty = {"query": np.zeros(0, np.int64), "node": np.zeros(0, np.int64), "score": np.zeros(0)}
        return pa.table({name: np.concatenate([empty[name], *parts]) for name, parts in found.items()})

    return search


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` (a condition
    on ``id``) holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    A query is not its own neighbour; ties go to the smaller id.  Fewer candidates than ``k`` are all
    returned.  Rows with a null id or a null, empty or zero vector, or one that holds a null, NaN or
    infinite value, take no part; vectors are compared with those of their own dimension; repeated
    rows count once.  Scores are computed from the original vectors in double precision.
    """
    usable = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).where("id IS NOT NULL").where(usable).distinct()
    by_vector = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    asked = rows.where(is_query).groupBy("vector").agg(F.lit(True).alias("asked"))
    # A node is a distinct vector, named by its smallest id.
    nodes = few.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")).join(asked, "vector", "left")
    nodes = cut_lineage(nodes.select("node", "vector", "ids", F.coalesce("asked", F.lit(False)).alias("asked")), "vectors")
    total, queries = nodes.agg(F.count("*"), F.count_if("asked")).first()
    query_blocks, vector_blocks = math.ceil(queries / QUERY_BLOCK) or 1, math.ceil(total / VECTOR_BLOCK) or 1

    def block(blocks: int):
        return F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    coded = map_slices(nodes.select("node", "vector"), "node bigint, vector array<float>, code binary, scale double", make_coder)
    size = F.size("vector").alias("size")
    left = nodes.where("asked").select("node", "vector", size, block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    right = coded.select("*", size, block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    groups = ["size", "q", "v"]
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(search_block(k + 1), "query bigint, node bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    found = found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    # One short list for each distinct query vector, then handed to every query that has it.
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list"))
    asking = rows.where(is_query).join(nodes.select("vector", F.col("node").alias("query")), "vector").select("id", "query")
    own = asking.join(lists, "query").select(F.col("id").alias("query_id"), F.expr(f"slice(filter(list, x -> x.vec_id <> id), 1, {k})").alias("list"))
    return own.select("query_id", F.posexplode("list").alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 20 = 0")
