"""A trie of conversations by their first turns, measured along an Euler tour.

Conversations that begin alike share nodes, so the trie shows what a trainer or a cache saves by
working on a shared beginning once.  Each node has an arc into it and an arc out of it; in the order
of a walk around the tree they form one linked list.  The list is ranked by contraction: elements are
taken out between their neighbours until a short list is left, and get their places back in reverse.
What lies below a node is then a difference of two prefix sums, so no subtree is ever gathered.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import digest_members, join_groups
from tidemark.operators.sequence import number_rows, rank_within
from tidemark.session import cut_lineage

NODE = ["depth", "x", "y"]
# A list of this length is ranked directly.
SHORT = 20_000
BLOCK = 1_000


def prefixes(turns: DataFrame) -> DataFrame:
    """The node of each turn: ``depth`` and ``x``, ``y``, 128 bits that stand for all turns so far.

    They are the running XOR of hashes of (place, role, text); ``up_x`` and ``up_y`` are the parent's.
    """
    bucket = F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-(1 << 62)))
    ranked = rank_within(turns, "conv_id", ["turn", "role", "text"], bucket, "depth")
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    own = ranked.select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        F.expr(f"depth div {BLOCK}").alias("block"),
        F.xxhash64("depth", "role", "text").alias("own_x"),
        F.xxhash64(F.lit("second"), "depth", "role", "text").alias("own_y"),
        words.alias("words"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "block").agg(F.bit_xor("own_x").alias("all_x"), F.bit_xor("own_y").alias("all_y"))
    before = [F.coalesce(F.bit_xor(f"all_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in "xy"]
    keyed = own.select("*", *(F.bit_xor(f"own_{c}").over(so_far).alias(f"in_{c}") for c in "xy"))
    keyed = keyed.join(blocks.select("conv_id", "block", *before), ["conv_id", "block"])
    keyed = keyed.select("*", *(F.col(f"in_{c}").bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in "xy"))
    return keyed.select("conv_id", *NODE, *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "xy"), "words")


def rank_list(links: DataFrame, short: int = SHORT) -> DataFrame:
    """Number the elements of a doubly linked list: ``id`` and ``position``, from 0.

    ``links`` has ``id``, ``before`` and ``after`` (bigint; null at the ends).  A round takes out every
    element whose random number is below both neighbours', about a third, and the one before it then
    leads to the one after it in more ``steps``.  All work together grows with the list's length.
    """
    levels: list[DataFrame] = []
    left = links.withColumn("steps", F.lit(1).cast("bigint"))
    while True:
        chance = [F.xxhash64(F.lit(len(levels)), c) for c in ("id", "before", "after")]
        out = F.col("before").isNotNull() & F.col("after").isNotNull() & (chance[0] < chance[1]) & (chance[0] < chance[2])
        left = cut_lineage(left.withColumn("out", out), "list")
        if left.count() <= short:
            break
        levels.append(left)
        nothing = F.lit(None).cast("bigint")
        told_before = F.struct(F.col("before").alias("id"), nothing.alias("new_before"), F.col("after").alias("new_after"), "steps")
        told_after = F.struct(F.col("after").alias("id"), F.col("before").alias("new_before"), nothing.alias("new_after"), F.lit(0).cast("bigint").alias("steps"))
        told = left.where("out").select(F.explode(F.array(told_before, told_after)).alias("told")).select("told.*")
        left = (
            left.where("NOT out")
            .unionByName(told, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.coalesce(F.max("new_before"), F.max("before")).alias("before"),
                F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
                F.sum("steps").alias("steps"),
            )
        )
    rest = {r["id"]: r for r in left.collect()}
    at, place, places = next((r["id"] for r in rest.values() if r["before"] is None), None), 0, []
    while at is not None:
        places.append((at, place))
        at, place = rest[at]["after"], place + rest[at]["steps"]
    ranked = links.sparkSession.createDataFrame(places, "id bigint, position bigint")
    for level in reversed(levels):
        ranked = level.withColumn("known", F.expr("if(out, after, id)")).join(ranked.withColumnRenamed("id", "known"), "known")
        ranked = ranked.select("id", F.expr("position - if(out, steps, 0)").alias("position"))
    return ranked


def below(tree: DataFrame, values: list[str], short: int = SHORT) -> DataFrame:
    """Each node's ``row`` and the sums of ``values`` over its subtree, itself included.

    ``tree`` has ``row``, ``parent``, ``first`` and ``last`` (its siblings' rows) and ``child`` and
    ``last_child``.  Arc 2 * row leads into a node, the next one out of it.
    """
    into = F.expr("struct(2 * row AS id, if(row > first, 2 * row - 1, 2 * parent) AS before, coalesce(2 * child, 2 * row + 1) AS after)")
    out = F.expr("struct(2 * row + 1 AS id, coalesce(2 * last_child + 1, 2 * row) AS before, if(row < last, 2 * row + 2, 2 * parent + 1) AS after)")
    links = tree.select(F.explode(F.array(into, out)).alias("arc")).select("arc.*")
    # Prefix sums over blocks of consecutive places, and over the blocks.
    width = isqrt(2 * tree.count()) + 1
    arcs = rank_list(links, short).select(F.expr("id div 2").alias("row"), F.expr("id % 2 = 0").alias("enters"), "position", F.expr(f"position div {width}").alias("block"))
    weights = [F.when(F.col("enters"), F.col(v)).otherwise(F.lit(0)).alias(v) for v in values]
    arcs = cut_lineage(arcs.join(tree.select("row", *values), "row").select("row", "enters", "position", "block", *weights), "arcs")
    blocks = arcs.groupBy("block").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values))
    so_far = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = arcs.select("*", *(F.sum(v).over(so_far).alias(f"in_{v}") for v in values)).join(blocks, "block")
    # The sum at the way out less the sum before the way in.
    part = [F.sum(F.expr(f"if(enters, {v} - in_{v} - before_{v}, in_{v} + before_{v})")).alias(v) for v in values]
    return sums.groupBy("row").agg(*part)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """The trie of all conversations, one row for each node, that is for each distinct sequence of first
    turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in order of ``turn`` (null
    first), then role and text, and a null role or text is an empty one.  Repeated rows are repeated
    turns.  Rows without a conversation id belong to no conversation.  ``conversations`` may list the
    ids of more conversations, which have no turns.  Without any conversation there is no node.

    Returns ``conv_id``, the smallest id of the conversations that begin so (its members); ``depth``,
    the number of turns; ``parent_conv_id``; ``n_convs``, the number of members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the words that a trainer saves
    in its subtree by reading each node's last turn once instead of once for each member; and
    ``ends_sha256``, the SHA-256 of the ids of members that end there, ascending and joined by commas.
    """
    ids = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("bigint")))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    root = ids.where("conv_id IS NOT NULL").distinct().select("conv_id", *(F.lit(0).cast("bigint").alias(c) for c in (*NODE, "up_x", "up_y", "words")))
    steps = cut_lineage(prefixes(said).unionByName(root), "prefixes")

    same = [F.first(c).alias(c) for c in ("up_x", "up_y", "words")]
    nodes = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    siblings = ["depth", "up_x", "up_y"]
    nodes = number_rows(nodes, [*siblings, "conv_id"], "row")
    families = nodes.groupBy(*siblings).agg(F.min("row").alias("first"), F.max("row").alias("last"))
    up = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("row").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    families = cut_lineage(families.join(up, siblings, "left"), "families")
    children = families.select(F.col("parent").alias("row"), F.col("first").alias("child"), F.col("last").alias("last_child"))
    tree = join_groups(nodes, families, siblings).join(children, "row", "left")
    tree = tree.withColumn("n_children", F.expr("coalesce(last_child - child + 1, 0)"))
    tree = tree.withColumn("n_leaves", F.expr("if(n_children = 0, 1L, 0L)")).withColumn("saved_tokens", F.expr("(n_convs - 1) * words"))
    tree = cut_lineage(tree, "trie")

    sums = below(tree, ["n_leaves", "saved_tokens"], short)
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("node.*", "conv_id")
    ends = digest_members(last, NODE, "conv_id").withColumnRenamed("sha256", "ends_sha256")
    measured = tree.drop("n_leaves", "saved_tokens").join(sums, "row").join(ends, NODE, "left")
    return measured.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
