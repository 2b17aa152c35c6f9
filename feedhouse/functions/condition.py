"""Column expressions for the mileage and damage fields of auction reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Odometer units whose readings are stored without conversion. Any other unit is treated as kilometres.
_UNCONVERTED_UNITS = ("mi", "hr")
_MILES_PER_KILOMETRE = Decimal("0.621371")


def odometer_miles(mileage: Column, units: Column | str) -> Column:
    """Convert an odometer reading to whole miles. Units are case-sensitive, and a null unit means miles."""
    skip_conversion = F.isnull(units) | F.trim(units).isin(*_UNCONVERTED_UNITS)
    converted = F.round(mileage * F.lit(_MILES_PER_KILOMETRE)).cast("bigint")
    return F.when(skip_conversion, mileage).otherwise(converted)


def is_flagged(text: Column | str) -> Column:
    """Return true for the flag ``1`` and false for anything else, including ``true`` and null."""
    return F.equal_null(F.trim(text), F.lit("1"))


def date_if_flagged(flag: Column, day: date) -> Column:
    """Return ``day`` where ``flag`` is true, otherwise null. The warehouse records when damage became known."""
    return F.when(flag, F.lit(day))
