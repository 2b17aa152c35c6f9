"""Streaming price drop alerts for ads."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.facts import AD_KEYS, get_ad_records, with_price
from feedhouse.operators.collapse import first_row_aggs
from feedhouse.operators.columns import blanks_to_null, stack
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.streaming.inbox import each_increment
from feedhouse.streaming.keyed_table import KeyedTable


def _filter_in_order_updates(candidates: DataFrame) -> DataFrame:
    """Keep rows with a later report day than all of the ad's preceding rows, adding the previous day and price.

    An ad's state row has a null ``row_id``, so it sorts first. Expects at most one candidate per ad and day.
    """
    arrival_window = Window.partitionBy(*AD_KEYS).orderBy("row_id")
    max_previous_day = F.max("report_day").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("previous_day", max_previous_day)
        .filter("previous_day IS NULL OR report_day > previous_day")
        .withColumn("previous_price", F.lag("price").over(arrival_window))
        .filter("row_id IS NOT NULL")
        .select(
            "row_id", *AD_KEYS, "report_day", "price", "previous_day", "previous_price"
        )
    )


@dataclass(frozen=True)
class PriceDrops:
    """Alerts for price drops of at least ``percent``, stored under ``path`` with each ad's last accepted price.

    Prices are kept in a table rather than as per-key streaming state, so that an ad's rows can be pre-aggregated
    to one per day before they are shuffled to a single task.
    """

    spark: SparkSession
    path: str
    percent: int = 5

    input_columns: ClassVar = ("row_id", *AD_KEYS, "report_date", "listingprice")

    @property
    def alerts(self) -> Table:
        return Table(self.spark, f"{self.path}/alerts")

    def follow(self, listings: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends an alert per price drop. Listings must arrive in ``row_id`` order."""
        priced_ads = with_price(get_ad_records(blanks_to_null(listings)))
        return each_increment(
            priced_ads.select("row_id", *AD_KEYS, "report_day", "price"), self._absorb
        )

    def _absorb(self, batch_df: DataFrame, increment: int) -> None:
        last_prices = KeyedTable(Table(self.spark, f"{self.path}/last_prices"), AD_KEYS)
        daily_prices = materialize(
            batch_df.groupBy(*AD_KEYS, "report_day").agg(
                *first_row_aggs(["row_id", "price"], "row_id")
            )
        )
        accepted = materialize(
            _filter_in_order_updates(
                stack([daily_prices, *last_prices.before(increment, daily_prices)])
            )
        )
        is_price_drop = f"price * 100 <= previous_price * {100 - self.percent}"
        self.alerts.append_once(str(increment), lambda: accepted.filter(is_price_drop))
        latest = accepted.groupBy(*AD_KEYS).agg(
            F.max("report_day").alias("report_day"),
            F.max_by("price", "report_day").alias("price"),
        )
        last_prices.update(latest, increment)
