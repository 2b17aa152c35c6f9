"""Entity resolution jobs that find connected components over shared inventory, VINs and stock numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS, filter_valid_vins, with_report_day
from feedhouse.feeds import LISTINGS, VIN_STATS
from feedhouse.functions.text import blank_to_null, normalize_name
from feedhouse.functions.vin import proper_vin
from feedhouse.operators.columns import stack
from feedhouse.operators.graph import (
    connected_components,
    count_partners,
    deduplicate_groups,
)
from feedhouse.operators.joins import join_summary
from feedhouse.session import run_concurrently
from feedhouse.sources.tables import read_staged
from feedhouse.storage.scratch import materialize


def dealer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of dealers that list the same vehicle on the same day, which would double-count its views."""
    dealer_vins = stack(
        read_staged(spark, data_dir, feed).select("dealer_id", "vin", "report_date")
        for feed in (LISTINGS, VIN_STATS)
    )
    memberships = materialize(
        deduplicate_groups(
            filter_valid_vins(with_report_day(dealer_vins)),
            "dealer_id",
            ["vin", "report_day"],
        )
    )
    components, neighbor_counts = run_concurrently(
        spark,
        lambda: connected_components(memberships, "dealer_id", ["link"]),
        lambda: materialize(count_partners(memberships, "dealer_id", ["link"])),
    )
    dealers = materialize(
        dealer_vins.select("dealer_id")
        .distinct()
        .join(components, "dealer_id", "left")
        .join(neighbor_counts, "dealer_id", "left")
        .selectExpr(
            "dealer_id",
            "coalesce(component, dealer_id) AS group_id",
            "nvl(partners, 0) AS linked_dealers",
        )
    )
    group_sizes = dealers.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_summary(dealers, group_sizes, ["group_id"]).select(
        "dealer_id", "group_id", "group_size", "linked_dealers"
    )


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads for the same vehicle across reposts, dealer transfers and typos.

    Ads are linked transitively by a shared valid VIN, or by a stock number shared within a dealer.
    """
    identifiers = materialize(
        read_staged(spark, data_dir, LISTINGS)
        .filter("classifiedadid IS NOT NULL")
        .groupBy(*AD_KEYS, "vin", "stocknumber")
        .agg(F.min("row_id").alias("row_id"))
        .withColumns(
            {
                "vin": proper_vin("vin"),
                "stocknumber": blank_to_null(normalize_name("stocknumber")),
            }
        )
    )
    ad_ids = identifiers.groupBy(*AD_KEYS).agg(F.min("row_id").alias("ad"))
    with_ad_ids = materialize(join_summary(identifiers, ad_ids, AD_KEYS))
    memberships = with_ad_ids.selectExpr(
        "ad",
        "stack(2, true, NULL, vin, false, dealer_id, stocknumber) AS (is_vin, scope, clue)",
    ).filter("clue IS NOT NULL")
    components = connected_components(memberships, "ad", ["is_vin", "scope", "clue"])
    clustered = with_ad_ids.join(components, "ad", "left").withColumn(
        "cluster_id", F.coalesce("component", "ad")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.expr("count_if(row_id = ad) AS cluster_ads"),
        F.count_distinct("vin").alias("cluster_vins"),
    )
    return join_summary(
        clustered.filter("row_id = ad").select(*AD_KEYS, "cluster_id"),
        cluster_sizes,
        ["cluster_id"],
    )
