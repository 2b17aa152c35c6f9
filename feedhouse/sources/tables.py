"""Readers for a directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.feeds import Feed
from feedhouse.operators.columns import blanks_to_null
from feedhouse.schemas import TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's staging table, converting empty strings to null."""
    return blanks_to_null(read_table(spark, data_dir, f"staged_{feed.name}"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)
