"""Reading a publisher's table with pushed-down members.  The table and its publisher are made up; the
publisher notes every request in a folder, since tasks run in processes of their own."""

from __future__ import annotations

import itertools
import json
import uuid
from collections import Counter
from math import prod

import pytest

from tidemark.sources.published import published_table, requests_within

VARIABLES = [
    {"code": "Aasta", "values": ["0", "1"], "value_texts": ["2020", "2021"], "time": True},
    {"code": "Sugu (kokku)", "values": ["0", "1", "2"], "value_texts": ["Both, all", "Males", "Females"]},
    {"code": "Vanus", "values": [str(i) for i in range(7)], "value_texts": [f"{i}-{i + 4}" for i in range(7)]},
]


def publisher(folder, limit):
    def answer(url, body, timeout):
        asked = {e["code"]: e["selection"]["values"] for e in json.loads(body)["query"]}
        (folder / uuid.uuid4().hex).write_text(json.dumps(asked))
        assert prod(map(len, asked.values())) <= limit, "refused"
        labels = [[v["value_texts"][int(m)] for m in asked[v["code"]]] for v in VARIABLES]
        cells = [f'" {sex}","{age}","{year}",{i}' for i, (year, sex, age) in enumerate(itertools.product(*labels))]
        return ("﻿" + "\r\n".join(['"Sugu","Vanus","Aasta","Value"', *cells]) + "\r\n").encode()

    return answer


def asked(folder):
    return [json.loads(p.read_text()) for p in folder.iterdir()]


def test_all_cells_arrive_once_within_the_limit(spark, tmp_path):
    rows = published_table(spark, "http://x", VARIABLES, publisher(tmp_path, 5), max_cells=5).collect()
    found = Counter((r["Aasta"], r["Sugu (kokku)"], r["Vanus"]) for r in rows)
    assert found == Counter((y, " " + s, a) for y, s, a in itertools.product(*(v["value_texts"] for v in VARIABLES)))
    assert len(asked(tmp_path)) > 1


def test_filters_on_members_change_the_request(spark, tmp_path):
    table = published_table(spark, "http://x", VARIABLES, publisher(tmp_path, 100))
    rows = table.where("Aasta = '2021' AND Vanus IN ('0-4', '3-7') AND value IS NOT NULL").collect()
    assert {(r["Aasta"], r["Vanus"]) for r in rows} == {("2021", "0-4"), ("2021", "3-7")} and len(rows) == 6
    assert asked(tmp_path) == [{"Aasta": ["1"], "Sugu (kokku)": ["0", "1", "2"], "Vanus": ["0", "3"]}]


def test_configured_selection_and_unknown_labels(spark, tmp_path):
    selection = [{"code": "Vanus", "selection": {"filter": "item", "values": ["1", "99"]}}, {"code": "Nowhere", "selection": {"filter": "item", "values": ["0"]}}]
    table = published_table(spark, "http://x", VARIABLES, publisher(tmp_path, 100), selection)
    assert table.where("`Sugu (kokku)` = 'Nobody'").collect() == []
    assert asked(tmp_path) == [{"Aasta": ["0", "1"], "Sugu (kokku)": ["0", "1", "2"], "Vanus": ["1"]}]
    nothing = [{"code": "Vanus", "selection": {"filter": "item", "values": ["99"]}}]
    assert published_table(spark, "http://x", VARIABLES, publisher(tmp_path, 100), nothing).collect() == []
    assert len(asked(tmp_path)) == 1


@pytest.mark.parametrize("limit", [1, 2, 7, 42, 1000])
def test_divided_selections_cover_each_cell_once(limit):
    members = {v["code"]: v["values"] for v in VARIABLES}
    parts = requests_within(members, limit)
    assert all(prod(map(len, p.values())) <= limit for p in parts)
    cells = Counter(cell for p in parts for cell in itertools.product(*p.values()))
    assert cells == Counter(itertools.product(*members.values()))
