"""Scanning delimited snapshots held as lines.

A snapshot file is one whole release of a cube.  Its lines are stored one row each, with the file
name and line number, so a scan is a narrow map over those rows: no shuffle, and every split and
unquote happens in JVM code.  The delimiter and shape of a file come from its source's registry
row, joined on ``source_id`` (a small table that Spark broadcasts when its size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import clean_line
from tidemark.functions.parsing import match_fields, unquote_fields


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a further column that is computed once per row.

    Spark moves a filter on a plain column towards the scan and repeats the column's expression there, once
    for each mention.  It moves no filter past the rows of an exploded array, here one for each row."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def parse_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every stored line split into fields, header lines included.

    Output columns: source_id, file_name, line_no, line, shape, delimiter, fields, n_fields.
    """
    registry = datasets.select("source_id", "shape", "delimiter")
    known = lines.select("source_id", "file_name", "line_no", "line").join(registry, "source_id")
    text = F.col("_text")
    # In steps, so that the text is cleaned once and matched in compiled code.
    cleaned = with_computed(known, "_text", clean_line("line", "line_no"))
    matched = with_computed(cleaned, "_matched", match_fields(text, F.col("delimiter")))
    # Looking at fields one by one has no compiled form.  As a plain column, that slows only the lines that need it.
    unquoted = matched.withColumn("_fields", unquote_fields(text, F.col("_matched"))).drop("_text", "_matched")
    parsed = with_computed(unquoted, "fields", F.col("_fields")).drop("_fields")
    return parsed.withColumn("n_fields", F.size("fields"))


def records(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Data records: every line but the header of its file."""
    return parse_lines(lines.filter(F.col("line_no") > 1), datasets)


def scan_delimited(lines: DataFrame, datasets: DataFrame, delimiter: str) -> DataFrame:
    """Records of the files whose source uses ``delimiter``, as raw string fields."""
    sources = datasets.filter(F.col("delimiter") == delimiter)
    return records(lines, sources).select("source_id", "file_name", "line_no", "fields", "n_fields")
