"""Predict make and model from VIN prefixes, using rules learned from labelled vehicles.

The first eight characters describe the manufacturer and vehicle in increasing detail; the rest include a check
digit and a serial number. The prefix length that identifies a model varies by manufacturer, so rules are learned
for every length and the matching rule with the highest confidence is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import join_summary
from feedhouse.warehouse.catalog import NAME_COLUMNS

_DESCRIPTOR_LENGTH = 8


def _with_descriptor(vehicles: DataFrame) -> DataFrame:
    return vehicles.withColumn("descriptor", F.substring("vin", 1, _DESCRIPTOR_LENGTH))


def _with_patterns(descriptors: DataFrame) -> DataFrame:
    lengths = f"sequence(0, {_DESCRIPTOR_LENGTH})"
    return descriptors.withColumn(
        "pattern",
        F.expr(f"explode(transform({lengths}, depth -> left(descriptor, depth)))"),
    )


def learn_rules(labelled_vehicles: DataFrame) -> DataFrame:
    """Return the most frequent make and model for each VIN prefix (``pattern``), with a ``confidence`` score.

    Confidence is smoothed as ``count / (total + 1)``, so a single mistyped VIN produces a low-confidence rule.
    """
    prefix_counts = _with_patterns(
        _with_descriptor(labelled_vehicles).groupBy("descriptor", *NAME_COLUMNS).count()
    )
    return (
        prefix_counts.groupBy("pattern", *NAME_COLUMNS)
        .agg(F.sum("count").alias("cars"))
        .groupBy("pattern")
        .agg(
            F.expr("max(struct(cars, make, model)) AS best"),
            F.expr("max(cars) / (sum(cars) + 1) AS confidence"),
        )
        .select("pattern", "best.make", "best.model", "confidence")
    )


def decode_vins(vehicles: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_make`` and ``predicted_model`` to rows with a valid ``vin``; null if there are no rules."""
    with_descriptors = _with_descriptor(vehicles)
    predictions = (
        join_summary(
            _with_patterns(with_descriptors.select("descriptor").distinct()),
            rules,
            ["pattern"],
        )
        .groupBy("descriptor")
        .agg(F.expr("max(struct(confidence, pattern, make, model)) AS rule"))
        .selectExpr(
            "descriptor", "rule.make AS predicted_make", "rule.model AS predicted_model"
        )
    )
    return join_summary(with_descriptors, predictions, ["descriptor"], "left").drop(
        "descriptor"
    )
