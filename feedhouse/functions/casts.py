"""Strict casts for string values in feeds.

Spark's built-in casts accept some values that the warehouse rejects (``2024`` as a date, tabs around a number) and
reject some that it accepts (``on`` as a boolean). Each function here validates the format first and returns null
for invalid input, regardless of the session's ANSI mode. Leading and trailing spaces are always allowed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,2)"

_YEAR = r"(?!0000)\d{4}"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_TIME = rf"{_YEAR}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY}{_ZONE}?)?"
_LOCAL_TIME = rf"{_YEAR}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY})?"
_SALE_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"

# Accepted boolean literals, in lowercase.
_TRUE = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
_FALSE = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A *{pattern} *\z"))


def to_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. ``12.0`` is rejected."""
    return F.when(_matches_pattern(text, _INTEGER), F.trim(text).try_cast("int"))


def to_long(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(_matches_pattern(text, _INTEGER), F.trim(text).try_cast("bigint"))


def to_amount(text: Column | str) -> Column:
    """Parse decimal or scientific notation, rounding to the nearest cent with ties away from zero."""
    trimmed = F.trim(text)
    # Rescaling 1e-999999999 exactly would stall a task, so treat values well below a cent as zero.
    scientific = F.when(F.abs(trimmed.try_cast("double")) < 0.001, "0").otherwise(
        trimmed
    )
    return (
        F.when(_matches_pattern(text, _DECIMAL), trimmed)
        .when(_matches_pattern(text, rf"{_DECIMAL}[eE]{_INTEGER}"), scientific)
        .try_cast(MONEY)
    )


def to_price(text: Column | str) -> Column:
    """Parse a positive amount, or return null. Dealers withhold a price by sending ``0`` or non-numeric text."""
    return F.nullifzero(F.greatest(to_amount(text), F.lit(0)))


def to_boolean(text: Column | str) -> Column:
    """Parse ``1``/``0``, ``on``/``off``, or any prefix of true, false, yes or no, ignoring case."""
    map_entries = ", ".join(
        f"'{literal}', {literal in _TRUE}" for literal in _TRUE + _FALSE
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), F.lower(F.trim(text)))


def to_time(text: Column | str) -> Column:
    """Parse an ISO date with an optional time as ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    return (
        F.when(_matches_pattern(text, _LOCAL_TIME), F.trim(text))
        .when(_matches_pattern(text, _TIME), F.regexp_extract(text, _LOCAL_TIME, 0))
        .try_cast("timestamp_ntz")
    )


def to_day(text: Column | str) -> Column:
    """Parse the date part of any value that :func:`to_time` accepts."""
    return F.when(_matches_pattern(text, _TIME), F.trim(text).try_cast("date"))


def to_sale_date(text: Column | str) -> Column:
    """Parse a valid month/day/year date. Leading zeros are optional."""
    iso_date = F.regexp_replace(F.trim(text), _SALE_DATE, "$3-$1-$2")
    return F.when(_matches_pattern(text, _SALE_DATE), iso_date.try_cast("date"))


@dataclass(frozen=True)
class TextType:
    """The expected type of a string column in a feed, with the name used in validation errors.

    ``probe`` is an optional, cheaper alternative to ``parse`` that returns null for the same inputs.
    """

    name: str
    parse: Callable[[Column | str], Column]
    probe: Callable[[Column | str], Column] | None = None

    def is_bad(self, text: Column | str) -> Column:
        """Return whether the value is non-empty and fails to parse as this type. The result is never null."""
        return F.when(
            F.octet_length(text) > 0, F.isnull((self.probe or self.parse)(text))
        ).otherwise(False)

    def require(self, text: Column | str) -> Column:
        """Parse the value, failing the query on invalid input instead of returning null."""
        error_message = F.concat(F.lit(f"not a valid {self.name}: "), text)
        return F.when(self.is_bad(text), F.raise_error(error_message)).otherwise(
            self.parse(text)
        )


INTEGER = TextType("integer", to_int)
LONG = TextType("integer", to_long)
AMOUNT = TextType("amount", to_amount)
BOOLEAN = TextType("boolean", to_boolean)
TIME = TextType("time", to_time, probe=to_day)
SALE_DATE = TextType("sale date", to_sale_date)
