"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, and its result is written and read
again, so a lost executor costs the current stage only.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality, repeats, simhash, toxicity
from tidemark.session import cut_lineage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose worst window is more likely clean, by a network fitted on the labels."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit_documents(documents, labels, ~toxicity.held_out())
    return toxicity.score(docs, model, COLUMNS).where("score < 0.5").select(*COLUMNS)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like their language."""
    return quality.judge(docs, columns=COLUMNS, source="source").where("kept").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.  Different texts
    may share an id or have none, so id and text together tell documents apart."""
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle=3, distance=3, key="key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = keyed.select("key", order.alias("order")).join(groups, "key").groupBy("component_id").agg(F.min("order").alias("order"))
    return keyed.join(first.select("order.key"), "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that occur more than once; a character that a cut splits goes too."""
    cleaned = repeats.remove_repeats(docs, ("doc_id", "lang", "source"), characters=True)
    return cleaned.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences for a byte-level model.  Each holds its bytes, so nothing else is
    needed to train on them."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_junk),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
