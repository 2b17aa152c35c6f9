"""K-means segmentation on standardised features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize


def with_segments(
    df: DataFrame, features: Sequence[str], n_segments: int, n_init: int = 4
) -> DataFrame:
    """Add a zero-based ``segment``. Use the lowest-cost of ``n_init`` fits, as k-means can reach poor local optima."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    raw = df.withColumn("raw", array_to_vector(F.array(*features)))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(raw)
        .transform(raw)
    )
    tasks = [
        partial(KMeans(k=n_segments, seed=seed, predictionCol="segment").fit, scaled)
        for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, *tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*df.columns, "segment")
