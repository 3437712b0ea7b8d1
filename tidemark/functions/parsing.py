"""Column expressions that turn raw snapshot text into fields, numbers and fingerprints.

Everything here is a plain ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation on the executors; no Python code is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a number: optional sign, digits with an optional fraction (or a fraction alone) and an
# optional exponent, with ASCII white space allowed around it.  Anything else ("..", "", "NaN",
# "1,234", "n/a") is not a number.
NUMBER_PATTERN = r"^[\t\n\x0B\f\r ]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[\t\n\x0B\f\r ]*$"

# ASCII white space, removed from both ends before a recognised number is converted.
_ASCII_SPACE = "\t\n\x0B\f\r "

# Separator placed between raw fields before they are fingerprinted.
HASH_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: Column | str, line_no: Column | str) -> Column:
    """Drop one byte-order mark from the first line and one trailing carriage return from any line."""
    line, line_no = _col(line), _col(line_no)
    marked = (line_no == 1) & line.startswith("\ufeff")
    no_bom = F.when(marked, F.substring(line, 2, F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _field_pattern(delimiter: str) -> str:
    d = "\\" + delimiter
    # A field follows a delimiter, and after one at the very end there is an empty field.  It is either a
    # double-quoted run (doubled quotes inside; an unclosed quote runs to the end of the line) or anything up
    # to the next delimiter.  The first group holds it as it stands, the second one without the quotes around it.
    return r'(?:' + d + r'(?!\z)|\z(?<=' + d + r'))("?+((?<=")[^"]*(?:""[^"]*)*+|[^' + d + r']*)"?+)'


def _unquote(field: Column) -> Column:
    # After the opening quote, an odd run of trailing quotes ends with the closing quote; an even
    # run (or none) means the quote was never closed and the field ran to the end of the line.
    inner = F.substring(field, 2, F.length(field))
    trailing = F.length(inner) - F.length(F.rtrim(inner, F.lit('"')))
    closed = (trailing % 2) == 1
    content = F.when(closed, F.substring(inner, 1, F.length(inner) - 1)).otherwise(inner)
    return F.when(field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column | str, delimiter: Column | str | None = None) -> Column:
    """Split one delimited line into its fields.

    Fields are separated by the delimiter outside double quotes.  A quoted field loses its quotes
    and a doubled quote inside stands for one; an unquoted field is kept exactly, spaces included;
    an empty field is the empty string.  ``delimiter`` may be a literal or a column holding one of
    ``,``, ``|`` or ``;`` (anything else is split at commas).
    """
    text = _col(text)
    return unquote_fields(text, match_fields(text, delimiter))


def match_fields(text: Column, delimiter: Column | str | None = None) -> Column:
    """The fields of a line, still quoted if the line has doubled quotes; see :func:`unquote_fields`."""

    def matches(group: int) -> Column:
        def split_at(d: str) -> Column:
            # With a delimiter before the first field too, the search leaps from one delimiter to the next.
            return F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(_field_pattern(d)), F.lit(group))

        if delimiter is None or isinstance(delimiter, str) and len(delimiter) == 1 and delimiter in ",|;":
            return split_at(delimiter or ",")
        d = _col(delimiter)
        return F.when(d == "|", split_at("|")).when(d == ";", split_at(";")).otherwise(split_at(","))

    return F.when(text.contains('""'), matches(1)).otherwise(matches(2))


def unquote_fields(text: Column, fields: Column) -> Column:
    """Matched fields without their quotes.  They are looked at one by one only where a quote may be doubled
    inside one."""
    return F.when(text.contains('""'), F.transform(fields, _unquote)).otherwise(fields)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def _number_text(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(_ASCII_SPACE))


def is_number(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def _rounded_integer(c: Column | str) -> Column:
    """The number rounded to an integer with halves away from zero, NULL when not a number or
    wider than 38 digits."""
    return F.when(is_number(c), _number_text(c).try_cast("decimal(38,0)"))


def number_value(c: Column | str, type_name: str) -> Column:
    """Recognised number text converted to ``type_name`` (rounding halves away from zero); only
    meaningful where :func:`is_number` holds."""
    return _number_text(c).try_cast(type_name)


def integer_parts(number_ok: Column, rounded: Column, precision: int) -> tuple[Column, Column]:
    """(value, overflow) from an already computed :func:`is_number` flag and rounded number."""
    limit = F.lit(10**precision).cast("decimal(38,0)")
    overflow = number_ok & (rounded.isNull() | (F.abs(rounded) >= limit))
    return F.when(~overflow, rounded.cast("bigint")), overflow


def integer_overflow(c: Column | str, precision: int) -> Column:
    """True when the text is a number whose rounded value needs more than ``precision`` digits."""
    value = _rounded_integer(c)
    limit = F.lit(10**precision).cast("decimal(38,0)")
    return is_number(c) & (value.isNull() | (F.abs(value) >= limit))


def try_integer(c: Column | str, precision: int) -> Column:
    """Lenient whole-number parse: junk is NULL; the value is NULL when it overflows ``precision``
    (callers that must fail on overflow test :func:`integer_overflow`)."""
    return F.when(~integer_overflow(c, precision), _rounded_integer(c).cast("bigint"))


def try_decimal(c: Column | str, precision: int = 10, scale: int = 1) -> Column:
    """Lenient decimal parse rounded to ``scale`` digits, halves away from zero; junk and overflow
    are NULL."""
    return F.when(is_number(c), _number_text(c).try_cast(f"decimal({precision},{scale})"))


def rescale_decimal(c: Column | str) -> Column:
    """A decimal rounded to a whole number, halves away from zero, as BIGINT."""
    return _col(c).cast("decimal(38,0)").cast("bigint")


def record_hash(fields: Column | str, n_fields: int) -> Column:
    """MD5 of the first ``n_fields`` raw fields joined by ``|``; a missing or NULL field counts as
    the empty string."""
    fields = _col(fields)
    parts = [F.coalesce(F.get(fields, i), F.lit("")) for i in range(n_fields)]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))
