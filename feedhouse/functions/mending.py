"""Repair values reformatted by spreadsheets and exports, where the intended value is unambiguous."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.casts import TextType

# Placeholders that sources send for missing values, in lowercase.
NULL_PLACEHOLDERS = ("", "-", "n/a", "na", "nan", "none", "null")

# A number with thousands separators or a fractional part. Sanitizing has replaced some commas with underscores.
_FORMATTED_NUMBER_PATTERN = r"\A *[+-]?(?:\d++|\d{1,3}(?:[,_]\d{3})++)(?:\.\d++)? *\z"
_NUMBER_CLEANUP_PATTERN = r"[,_]|\.00?\z"


@cache
def mender(kind: TextType) -> Callable[[Column], Column]:
    """Return a repair function for a type: ``N/A`` becomes null, and ``1,204`` or ``12.0`` becomes plain digits.

    Valid values are left unchanged, as are ambiguous ones such as ``7 views``.
    """

    def repair(text: Column) -> Column:
        cleaned = F.regexp_replace(F.trim(text), _NUMBER_CLEANUP_PATTERN, "")
        return (
            F.when(~kind.is_bad(text), text)
            .when(F.lower(F.trim(text)).isin(*NULL_PLACEHOLDERS), None)
            .when(
                text.rlike(_FORMATTED_NUMBER_PATTERN) & ~kind.is_bad(cleaned), cleaned
            )
            .otherwise(text)
        )

    return repair
