"""Strict parsing of individual CSV lines.

A valid field either contains no separator or quote, or is fully quoted with inner quotes doubled.
Spark's CSV parser handles malformed lines on a best-effort basis; these expressions detect them so
that they can be quarantined. The patterns never backtrack, regardless of line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches the content of a quoted field, excluding the enclosing quotes.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def clean_line(line: Column, is_first: Column) -> Column:
    """Strip one trailing carriage return and, on the first line, the byte-order mark."""
    bom_length = (is_first & line.startswith(BYTE_ORDER_MARK)).cast("int")
    cr_length = line.endswith("\r").cast("int")
    return substring(line, bom_length + 1, length(line) - bom_length - cr_length)


def parse_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed."""
    sep = re.escape(separator)
    quoted = QUOTED_CONTENT_PATTERN
    unquoted = f'[^"{sep}]*+'
    terminated = concat(line, lit(separator))
    is_valid = terminated.rlike(rf'\A(?:(?:"{quoted}"|{unquoted}){sep})++\z')
    values = regexp_extract_all(
        terminated, lit(f'"?+((?<="){quoted}|{unquoted})"?+{sep}'), 1
    )
    return when(~line.contains('"'), split(line, sep)).when(is_valid, values)


def is_valid_record_fragment(line: Column, separator: str) -> Column:
    """Check whether a line is well-formed, allowing it to start or end inside a quoted field."""
    sep = re.escape(separator)
    field = rf'(?:"{QUOTED_CONTENT_PATTERN}(?:"|\z)|[^"{sep}]*+)'
    first_field = rf'{BYTE_ORDER_MARK}?{field}|{QUOTED_CONTENT_PATTERN}(?:"|\z)'
    return line.rlike(rf"\A(?:{first_field})(?:{sep}{field})*+\z")


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `parse_fields`."""
    return replace(field, lit('""'), lit('"'))
