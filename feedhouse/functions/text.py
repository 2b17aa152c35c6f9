"""Helpers for cleaning free text, names and delimited lists stored in a single field."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separates list elements within a single staged field.
LIST_SEPARATOR = "||||"

# Sequences that would corrupt a delimited record: escaped and literal line breaks, and backslashes.
_LINE_BREAK_PATTERN = r"\\[nr]|[\n\r\\]"
LINE_BREAK_CHARS = "\n\r\\"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Delimited files cannot distinguish the two, so the feeds treat them alike."""
    return F.nullif(text, F.lit(""))


def sanitize_text(text: Column | str, delimiter: str) -> Column:
    """Make text safe for a delimited field: line breaks and backslashes become spaces, the delimiter becomes ``_``."""
    # Few values contain these characters, and checking for them is much cheaper than running the regex.
    needs_cleanup = reduce(
        or_, (F.contains(text, F.lit(char)) for char in LINE_BREAK_CHARS)
    )
    single_line = F.coalesce(
        F.when(needs_cleanup, F.regexp_replace(text, _LINE_BREAK_PATTERN, " ")), text
    )
    return F.replace(single_line, F.lit(delimiter), F.lit("_"))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name for matching."""
    return F.upper(F.trim(text))


def join_list(values: Column | str) -> Column:
    """Join the non-null elements of an array into one string, which is empty if there are none."""
    return F.concat_ws(LIST_SEPARATOR, values)


def split_list(text: Column | str) -> Column:
    """Split the output of :func:`join_list` back into an array. An empty string becomes null."""
    return F.split(blank_to_null(text), re.escape(LIST_SEPARATOR))


def first_non_null(values: Column | str) -> Column:
    """Return the first non-null element of an array, or null if there is none."""
    return F.try_element_at(F.array_compact(values), F.lit(1))
