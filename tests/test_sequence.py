"""Consecutive numbering and per-group ranks, including one group holding most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.sequence import number_rows, rank_within


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    rows = number_rows(df.repartition(13), ["k"], "n").collect()
    assert sorted((r.k, r.n) for r in rows) == [(k, k + 1) for k in range(5000)]


def test_rank_within_a_hot_group(spark):
    # One group holds 2,000 of 2,030 rows, spread over 40 buckets; bucket = order // 50.
    data = [("hot", i) for i in range(2000)] + [(f"g{j}", i) for j in range(10) for i in range(3)]
    df = spark.createDataFrame(data, "g string, o int")
    ranked = rank_within(df, "g", ["o"], (F.col("o") / 50).cast("int"), "r", following={"o": "next_o"})
    got = {(r.g, r.o): (r.r, r.next_o) for r in ranked.collect()}
    expected = {}
    for g in {g for g, _ in data}:
        os_ = sorted(o for gg, o in data if gg == g)
        for i, o in enumerate(os_):
            expected[(g, o)] = (i + 1, os_[i + 1] if i + 1 < len(os_) else None)
    assert got == expected
