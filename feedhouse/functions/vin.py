"""Validate vehicle identification numbers (VINs) and classify the invalid ones."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.text import normalize_name

VIN_LENGTH = 17

# Letter transliteration values and position weights for the North American check digit.
_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
_LETTER_VALUES = "12345678123457923456789"
_POSITION_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
_CHECK_DIGITS = "0123456789X"
_CHECK_DIGIT_POSITION = 9

# Java regexes match explicitly listed characters with a single table lookup, but test ranges sequentially.
_ALPHABET = f"[{digits}{_LETTERS}]"
_REPEATED_CHAR_PATTERN = r"(.)\1*+\z"


def proper_vin(text: Column | str) -> Column:
    """Return the normalized VIN if it has 17 allowed characters that are not all identical, otherwise null."""
    vin = normalize_name(text)
    return F.when(
        vin.rlike(rf"\A(?!{_REPEATED_CHAR_PATTERN}){_ALPHABET}{{{VIN_LENGTH}}}\z"), vin
    )


def check_digit(vin: Column) -> Column:
    """Compute the expected check digit (ninth character) of a well-formed VIN."""
    values = F.split(F.translate(vin, _LETTERS, _LETTER_VALUES), "")
    weighted_values = F.zip_with(
        values,
        F.lit(_POSITION_WEIGHTS),
        lambda value, weight: value.cast("int") * weight,
    )
    weighted_sum = F.aggregate(weighted_values, F.lit(0), lambda acc, x: acc + x)
    return F.substr(F.lit(_CHECK_DIGITS), weighted_sum % 11 + 1, F.lit(1))


def vin_defect(vin: Column) -> Column:
    """Return the most severe validation error for a normalized VIN, or null if it passes all checks."""
    return (
        F.when(F.length(vin) != VIN_LENGTH, "bad_length")
        .when(~vin.rlike(rf"\A{_ALPHABET}+\z"), "bad_character")
        .when(vin.rlike(rf"\A{_REPEATED_CHAR_PATTERN}"), "placeholder")
        .when(
            F.substring(vin, _CHECK_DIGIT_POSITION, 1) != check_digit(vin),
            "bad_check_digit",
        )
    )
