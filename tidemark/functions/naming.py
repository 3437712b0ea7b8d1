"""Snapshot file names, the time they carry, and audit text limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A snapshot file is named <source_id>_<yyyyMMdd_HHmmss>.csv, optionally gzip-compressed.
SNAPSHOT_SUFFIXES = (".csv", ".csv.gz")
_NAME_TIME = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.csv(?:\.gz)?$"

# Longest error text kept in the audit log.
ERROR_TEXT_LIMIT = 4000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_time(file_name: Column | str) -> Column:
    """The fetch time written in a snapshot name, as TIMESTAMP_NTZ (NULL when absent)."""
    name = _col(file_name)
    part = [F.regexp_extract(name, _NAME_TIME, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        name.rlike(_NAME_TIME), F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(8,6)"))
    )


def is_snapshot_name(file_name: Column | str) -> Column:
    """Names ending exactly in .csv or .csv.gz (case matters)."""
    name = _col(file_name)
    return name.endswith(SNAPSHOT_SUFFIXES[0]) | name.endswith(SNAPSHOT_SUFFIXES[1])


def snapshot_name(source_id: Column | str, fetched_at: Column | str) -> Column:
    """<source_id>_<yyyyMMdd_HHmmss>.csv; the fraction of a second is dropped, not rounded.

    The time is taken from the timestamp's text, so it doesn't depend on the session's time zone."""
    time = F.translate(F.substring(_col(fetched_at).cast("string"), 1, 19), " -:", "_")
    return F.concat(_col(source_id), F.lit("_"), time, F.lit(".csv"))


def truncate_error(text: Column | str) -> Column:
    """The first 4,000 characters of an error text."""
    return F.substring(_col(text), 1, ERROR_TEXT_LIMIT)
