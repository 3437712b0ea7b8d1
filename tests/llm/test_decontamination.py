"""Benchmark passages in documents, against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import decontamination

WORDS = [f"w{i}" for i in range(40)] + ["É", "straße", "字"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(hit):
    out = []
    for i in sorted(hit):
        if out and out[-1][1] == i:
            out[-1][1] = i + 1
        else:
            out.append([i, i + 1])
    return [tuple(r) for r in out]


@pytest.mark.parametrize("block_rows", [decontamination.BLOCK_ROWS, 40])
def test_hits_equal_brute_force(spark, block_rows):
    chance = random.Random(3)
    prose = lambda n: chance.choices(WORDS, k=n)
    items = [(i, " ".join(prose(12 + i))) for i in range(12)] + [(3, "w1 w2"), (50, "STRASSE-straße"), (51, ""), (52, None), (None, "É É")]
    items += [(60, items[0][1]), (60, items[0][1])]
    docs = []
    for i in range(60):
        passage = (items[i % 12][1]).split()
        cut = passage[i % 3 : 9 + i % 3 + i % 4]
        docs.append((i, ("-" if i % 2 else ", ").join(prose(i)) + "\n" + " ".join(cut).upper().replace("É", "é" if i % 5 else "É") + "! " + " ".join(prose(i % 7)), "x", "y"))
    docs += [(100, None, "x", "y"), (101, " \n", "x", "y"), (None, items[1][1], "x", "y"), docs[4], (102, "w1", "x", "y"), (103, "w2", "x", "y")]
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for start in range(len(found) - size + 1) if size else ():
            windows.setdefault(tuple(found[start : start + size]), set()).add(item)
    want = []
    for doc, text, *_ in docs:
        found, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(found) - size + 1):
                if owners := windows.get(tuple(found[start : start + size])):
                    hit.update(range(start, start + size))
                    ids |= owners
        want.append((doc or -1, len(found), runs(hit), sorted(ids - {None})))
    tables = spark.createDataFrame(docs, "doc_id long, text string, item_id string, spans string"), spark.createDataFrame(items, "item_id long, text string")
    got = [(r["doc_id"] or -1, r["n_words"], [tuple(s) for s in r["spans"]], r["item_ids"]) for r in decontamination.contamination(*tables, block_rows=block_rows).collect()]
    assert sorted(got) == sorted((d if d != 0 else -1, *rest) for d, *rest in want)
    assert any(spans for _, _, spans, _ in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(docs, items).collect()] == [(1, 2, [], [])]
    assert decontamination.contamination(docs.limit(0), items).collect() == []
