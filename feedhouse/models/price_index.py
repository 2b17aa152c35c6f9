"""A repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing prices of the same vehicle separates price movements from changes in the vehicle mix.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.dates import week_start
from feedhouse.operators.graph import connected_components
from feedhouse.storage.scratch import materialize

_INDEX_SCHEMA = "week_start date, base_week date, pair_count bigint, price_index double"


def _aggregate_price_changes(offers: DataFrame) -> DataFrame:
    """Pair consecutive offers per VIN, then count the pairs and sum their log price changes per pair of weeks."""
    vin_window = Window.partitionBy("vin").orderBy("sale_date")
    priced = offers.where("price IS NOT NULL").withColumn(
        "later", week_start("sale_date")
    )
    pairs = priced.withColumns(
        {
            "earlier": F.lag("later").over(vin_window),
            "change": F.log("price") - F.log(F.lag("price").over(vin_window)),
        }
    )
    return (
        pairs.where("earlier < later")
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("change").alias("change"))
    )


def fit_price_index(offers: DataFrame) -> DataFrame:
    """Fit a least-squares index for every week in a repeat-offer pair, normalized to 100 in its ``base_week``.

    Spark aggregates the offers to one row per pair of weeks, which is sufficient for the normal equations. Their
    size depends on the number of weeks rather than the number of offers, and each connected component of weeks is
    solved independently.
    """

    def solve_component(changes: pd.DataFrame) -> pd.DataFrame:
        weeks, week_indices = np.unique(
            np.concatenate([changes["earlier"], changes["later"]]), return_inverse=True
        )
        earlier, later = np.split(week_indices, 2)
        adjacency = np.zeros((len(weeks), len(weeks)))
        adjacency[earlier, later] = adjacency[later, earlier] = changes["pairs"]
        pair_counts = adjacency.sum(axis=1)
        rhs = np.bincount(later, changes["change"], len(weeks)) - np.bincount(
            earlier, changes["change"], len(weeks)
        )
        effects = np.linalg.solve((np.diag(pair_counts) - adjacency)[1:, 1:], rhs[1:])
        return pd.DataFrame(
            {
                "week_start": weeks,
                "base_week": weeks[0],
                "pair_count": pair_counts.astype("int64"),
                "price_index": 100 * np.exp(np.append(0.0, effects)),
            }
        )

    changes = materialize(_aggregate_price_changes(offers))
    endpoints = changes.selectExpr(
        "earlier", "later", "explode(array(earlier, later)) AS week"
    )
    base_weeks = connected_components(endpoints, "week", ["earlier", "later"]).toDF(
        "later", "base_week"
    )
    return (
        changes.join(base_weeks, "later")
        .groupBy("base_week")
        .applyInPandas(solve_component, _INDEX_SCHEMA)
    )
