"""Column functions on rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal
from itertools import product

import model
from pyspark.sql import functions as F

from tidemark.functions import (
    clean_line,
    integer_overflow,
    name_time,
    record_hash,
    rescale_decimal,
    snapshot_name,
    split_fields,
    trim_spaces,
    truncate_error,
    try_decimal,
    try_integer,
)
from tidemark.operators.staging import loader_lines

# Made-up snapshot lines for the test, with odd quoting, empty fields and padding.
LINES = [
    '"MH88 Anxiety, acute","Males","5-9","1995",5',
    '"A ""quoted"" label",,"x",2001,..',
    ",a",
    "a,",
    "",
    '"",""""',
    '" padded ","\tTab",1e3,28.15',
    '"unterminated,field',
]


def test_split_matches_character_model(spark):
    for delim in (",", ";", "|"):
        rows = [(line.replace(",", delim),) for line in LINES]
        df = spark.createDataFrame(rows, "line string")
        got = [r.f for r in df.select(split_fields("line", delim).alias("f")).collect()]
        assert got == [model.split(r[0], delim) for r in rows]


def test_split_with_delimiter_column(spark):
    df = spark.createDataFrame([("a;b,c", ";"), ("a;b,c", ","), ("a|b", "|")], "line string, d string")
    got = [r.f for r in df.select(split_fields("line", F.col("d")).alias("f")).collect()]
    assert got == [["a", "b,c"], ["a;b", "c"], ["a", "b"]]


def test_split_matches_character_model_on_every_short_line(spark):
    lines = ["".join(chars) + "b" for n in range(8) for chars in product('",a', repeat=n)]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields("line").alias("f")).collect()}
    assert got == {line: model.split(line, ",") for line in lines}


def test_filters_on_parsed_lines_do_not_repeat_the_parsing(spark):
    lines = spark.createDataFrame([("S", "S_1.csv", 1, "a,b"), ("S", "S_1.csv", 2, "x,1999,y,z")], "source_id string, file_name string, line_no int, line string")
    datasets = spark.createDataFrame([("S", "incidence", ",")], "source_id string, shape string, delimiter string")
    judged = loader_lines(lines, datasets)

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    bad = judged.filter("reason IS NOT NULL")
    assert splits(bad) == splits(judged) == splits(judged.filter("n_fields > 2"))
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "field_count")]


def test_clean_line_removes_one_mark_and_one_return(spark):
    df = spark.createDataFrame([("﻿h\r", 1), ("﻿x\r\r", 2), ("plain", 3)], "line string, n int")
    got = [r.c for r in df.select(clean_line("line", "n").alias("c")).collect()]
    assert got == ["h", "﻿x\r", "plain"]


PARSE_CASES = [
    # text, integer value, overflow at 4 digits, one-decimal value, decimal then whole count
    ("..", None, False, None, None),
    ("", None, False, None, None),
    ("NaN", None, False, None, None),
    ("1,234", None, False, None, None),
    ("n/a", None, False, None, None),
    (" 12 ", 12, False, Decimal("12.0"), 12),
    ("1e3", 1000, False, Decimal("1000.0"), 1000),
    ("28.15", 28, False, Decimal("28.2"), 28),
    ("-2.5", -3, False, Decimal("-2.5"), -3),
    ("2.45", 2, False, Decimal("2.5"), 3),
    ("1000000000", None, True, None, None),
    ("28.0", 28, False, Decimal("28.0"), 28),
    ("2015.0", 2015, False, Decimal("2015.0"), 2015),
    ("12345", None, True, Decimal("12345.0"), 12345),
    (None, None, False, None, None),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(c[0],) for c in PARSE_CASES], "t string")
    rows = df.select(
        try_integer("t", 4).alias("i"),
        integer_overflow("t", 4).alias("o"),
        try_decimal("t").alias("d"),
        rescale_decimal(try_decimal("t")).alias("r"),
    ).collect()
    for case, row in zip(PARSE_CASES, rows):
        assert (row.i, bool(row.o), row.d, row.r) == case[1:], case[0]
        assert model.try_integer(case[0], 4) == (case[1], case[2])


def test_record_hash_laws(spark):
    df = spark.createDataFrame(
        [(["a", None, "28"],), (["a", "", "28"],), (["a", "", "28.0"],), (["a"],), (["a", "", "", "extra"],)],
        "f array<string>",
    )
    got = [r.h for r in df.select(record_hash("f", 3).alias("h")).collect()]
    assert got[0] == got[1] == hashlib.md5(b"a||28").hexdigest()
    assert got[2] != got[1]
    assert got[3] == got[4] == hashlib.md5(b"a||").hexdigest()


def test_trim_spaces_only(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), (" a",), (None,)], "s string")
    got = [r.t for r in df.select(trim_spaces("s").alias("t")).collect()]
    assert got == ["a b", "\ta\t", " a", None]


def test_names_and_errors(spark):
    df = spark.createDataFrame(
        [("S_1", dt.datetime(2024, 3, 5, 7, 8, 9, 999999), "x" * 4001)], "s string, t timestamp_ntz, e string"
    )
    row = df.select(
        snapshot_name("s", "t").alias("n"), truncate_error("e").alias("e")
    ).first()
    assert row.n == "S_1_20240305_070809.csv"
    assert len(row.e) == 4000
    names = spark.createDataFrame([("A_B_20240101_235959.csv.gz",), ("x.json",), ("Y_20241301_000000.csv",)], "n string")
    got = [r.t for r in names.select(name_time("n").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 23, 59, 59), None, None]


def test_snapshot_name_in_a_zone_with_clock_changes(spark):
    """03:30 doesn't exist in Tallinn on 2024-03-31; the name keeps it all the same."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Tallinn")
    try:
        at = F.lit("2024-03-31 03:30:00.75").cast("timestamp_ntz")
        assert spark.range(1).select(snapshot_name(F.lit("LR1"), at)).first()[0] == "LR1_20240331_033000.csv"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
