from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedhouse.functions import casts
from feedhouse.functions.condition import is_flagged, odometer_miles
from feedhouse.functions.dates import (
    explode_date_range,
    epoch_micros,
    from_epoch_micros,
)
from feedhouse.functions.mending import mender
from feedhouse.functions.text import (
    first_non_null,
    join_list,
    normalize_name,
    sanitize_text,
    split_list,
)
from feedhouse.functions.vin import proper_vin, vin_defect


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_mapping(column_fn, expected: dict):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(df.select("text", column_fn(F.col("text"))).collect()) == expected

    return assert_mapping


def test_integer_casts(check):
    invalid = dict.fromkeys(
        [None, "", " ", "12.0", "1_204", "N/A", "7\n", "\t7", "٣", "1 2", "2147483648"]
    )
    check(
        casts.to_int,
        {" 12 ": 12, "+5": 5, "-007": -7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
        | invalid,
    )
    check(casts.to_long, {"2147483648": 2**31, str(2**63): None})


def test_amount_casts(check):
    valid = {
        "19999.995": "20000.00",
        "-0.005": "-0.01",
        "1.5e4": "15000.00",
        ".5": "0.50",
        "5.": "5.00",
        "5E-3": "0.01",
    }
    valid |= {
        "0e50": "0.00",
        "1e-999999999": "0.00",
        "99999999999999999.99": "99999999999999999.99",
    }
    invalid = dict.fromkeys(
        [
            "Call",
            ".",
            "1e",
            "NaN",
            "Infinity",
            "1,000",
            "1d",
            "1e17",
            "1e999999999",
            "9" * 17 + ".995",
        ]
    )
    check(
        casts.to_amount,
        {text: Decimal(value) for text, value in valid.items()} | invalid,
    )
    check(
        casts.to_price, {"0": None, "0.004": None, "-5": None, "0.005": Decimal("0.01")}
    )


def test_boolean_cast(check):
    truthy = ["1", "On", "t", "TRU", " yes ", "Y"]
    falsy = ["0", "of", "OFF", "f", "fals", "n", "No"]
    invalid = [None, "", " ", "o", "2", "truely", "nope"]
    check(
        casts.to_boolean,
        dict.fromkeys(truthy, True)
        | dict.fromkeys(falsy, False)
        | dict.fromkeys(invalid),
    )


def test_timestamp_and_date_casts_ignore_time_zone(check):
    timestamps = {
        "2021-02-08T10:00:00-05:00": datetime(2021, 2, 8, 10),
        "2024-03-10 02:30:00+23:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29 23:59:59.000001Z ": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2024-01-09": datetime(2024, 1, 9),
    }
    invalid = [
        "2024",
        "2024-1-9",
        "2023-02-29",
        "2024-01-09Z",
        "2024-01-09T10:00",
        "2024-01-09 24:00:00",
        "0000-01-01",
    ]
    check(casts.to_time, timestamps | dict.fromkeys(invalid))
    check(
        casts.to_day,
        {text: ts.date() for text, ts in timestamps.items()} | dict.fromkeys(invalid),
    )


def test_sale_date_cast(check):
    invalid = dict.fromkeys(["2/30/2021", "13/1/2021", "2/8/21", "2021-02-08"])
    check(
        casts.to_sale_date,
        {"02/08/2021": date(2021, 2, 8), " 2/8/2021 ": date(2021, 2, 8)} | invalid,
    )


def test_strict_cast_raises_only_on_invalid_input(spark, check):
    check(
        casts.INTEGER.is_bad,
        {None: False, "": False, "12": False, " ": True, "12.0": True},
    )
    check(casts.INTEGER.require, {None: None, "": None, " 12": 12})
    with pytest.raises(PySparkException, match="not a valid integer: 12.0"):
        spark.range(1).select(casts.INTEGER.require(F.lit("12.0"))).collect()


def test_repairs_only_unambiguous_values(check):
    repaired = {
        "12.0": "12",
        " 1_204 ": "1204",
        "-1,204.00": "-1204",
        "N/A": None,
        " ": None,
        "-": None,
        None: None,
    }
    unchanged = [
        "",
        " 12 ",
        "12.5",
        "1.000",
        "12,04",
        "7 views",
        "'21",
        "99999999999",
        "3,000,000,000",
    ]
    check(mender(casts.INTEGER), repaired | {text: text for text in unchanged})
    check(mender(casts.AMOUNT), {"12,500.50": "12500.50", "12.0": "12.0", "ask": "ask"})
    check(mender(casts.BOOLEAN), {"1.0": "1", "n": "n", "NA": None, "maybe": "maybe"})


def test_sanitize_text_and_normalize_name(check):
    sanitized = {
        "a\r\nb": "a  b",
        "a\\nb": "a b",
        "a\\\\nb": "a  b",
        "x^y,z": "x_y,z",
        '"é"\t': '"é"\t',
        None: None,
    }
    check(lambda text: sanitize_text(text, "^"), sanitized)
    check(
        normalize_name,
        {" ford ": "FORD", "ford\t": "FORD\t", "  ": "", "straße é": "STRASSE É"},
    )


def test_list_functions(spark, check):
    urls_df = spark.createDataFrame(
        [([None, "u1", None, "u2"],), ([],), (None,)], "urls array<string>"
    )
    result_df = urls_df.select(join_list("urls"), first_non_null("urls"))
    assert result_df.collect() == [("u1||||u2", "u1"), ("", None), ("", None)]
    check(
        split_list, {"u1||||u2": ["u1", "u2"], "a|||||b||||": ["a", "|b", ""], "": None}
    )


def test_mileage_conversion_and_flags(check):
    miles_by_unit = {
        "mi": 100_000,
        " hr ": 100_000,
        None: 100_000,
        "km": 62_137,
        "MI": 62_137,
    }
    check(lambda units: odometer_miles(F.lit(100_000), units), miles_by_unit)
    rounding_cases = {
        "1": 1,
        "500000": 310_686,
        "-500000": -310_686,
        str(2**63 - 1): 5_731_135_905_912_488_898,
    }
    check(
        lambda mileage: odometer_miles(casts.to_long(mileage), F.lit("km")),
        rounding_cases,
    )
    check(is_flagged, {"1": True, " 1 ": True, "0": False, "true": False, None: False})


def test_vin_validation(check):
    vin = "1M8GDM9AXKP042788"
    invalid = dict.fromkeys(
        ["0" * 17, "TBD", vin[:16], f"{vin}\n", vin.replace("0", "O"), None]
    )
    check(proper_vin, {vin: vin, f" {vin.lower()} ": vin} | invalid)
    defects = {"TBD": "bad_length", "O" * 17: "bad_character", "1" * 17: "placeholder"}
    check(vin_defect, defects | {vin.replace("X", "1"): "bad_check_digit", vin: None})


def test_epoch_conversion_round_trips_without_dst_shift(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 1, 1),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp_ntz")
    assert [
        ts for (ts,) in df.select(from_epoch_micros(epoch_micros("time"))).collect()
    ] == timestamps


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        explode_date_range(date(2024, 1, 2), date(2024, 1, 1))
