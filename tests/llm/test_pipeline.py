"""The corpus pipeline's stages on small rows.  All texts are made up."""

from __future__ import annotations

import collections
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_cuts_remove_split_characters_only(spark):
    # The replacement characters stand in the source; the passage begins and ends inside a character:
    # "é" and "è" share their first byte, "é" and "ĩ" their last.
    passage = "".join(random.Random(4).choices("abcdefgh ", k=230))
    rows = [(1, "one � é" + passage + "é end �"), (2, "two ĩ" + passage + "è stop"), (3, "no cut �")]
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, frame(spark, rows), "").collect()}
    assert found == {1: "one �  end �", 2: "two  stop", 3: "no cut �"}


def test_near_copies_are_told_apart_by_id_and_text(spark):
    text = lambda i: " ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=80))
    rows = [(5, text(1)), (5, text(2)), (5, text(2)), (7, text(1)), (None, text(2)), (None, text(3)), (None, text(3)), (3, text(4)), (9, text(4))]
    found = corpus_pipeline.drop_near_copies(spark, frame(spark, rows), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == sorted([(5, text(1)), (5, text(2)), (0, text(3)), (3, text(4))])


def test_packed_sequences_hold_every_text(spark):
    rows = [(i, "é" * i + "x" * (i * i % 977), "en", "s", 0) for i in range(300)] + [(7, "same id", "en", "s", 0), (None, "no id", "en", "s", 0), (8, None, None, None, None), (9, "long " * 9000, "en", "s", 0)]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    found = collections.defaultdict(list)
    for r in packed:
        assert len(r["data"]) == r["used"] <= r["capacity"]
        at = 0
        for p in r["pieces"]:
            found[p["doc_id"]].append((p["start"], r["data"][at : at + p["length"]]))
            at += p["length"]
    # Texts that share an id are told apart by where they begin and by their end marks.
    texts = lambda pieces: sorted(b"".join(data for _, data in sorted(pieces)).split(b"\0")[:-1])
    want = collections.defaultdict(list)
    for doc, text, *_ in rows:
        if text:
            want[doc].append(text.encode())
    assert {doc: texts(pieces) for doc, pieces in found.items() if doc != 9} == {doc: sorted(t) for doc, t in want.items() if doc != 9}
    assert sum(len(data) for _, data in found[9]) == sum(len(t) + 1 for t in want[9])
