"""Serialize rows as self-describing JSON documents for consumers that store one document per record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_documents(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key columns and a ``payload`` column with the whole row losslessly serialized as a JSON object."""
    return df.select(
        *key, F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS).alias("payload")
    )
