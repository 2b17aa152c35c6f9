"""Shared helpers for running Arrow and NumPy code over DataFrames."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedhouse.functions.text import quoted
from feedhouse.llm.arrays import SLICE_BYTES, list_array, iter_batch_slices

VECTOR_CHUNK_SCHEMA = "start int, part array<double>"

_CHUNK_LENGTH = 1024
_TASKS_PER_REDUCER = 256


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def map_column(
    input_col: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column, one size-limited slice of rows at a time."""

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch, slice_bytes):
                yield func(batch[row_slice])

    return map_slices(input_col)


def with_text_results(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], list[pa.Array | np.ndarray]],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``result_schema``, which ``func`` computes from ``text_col`` in one pass."""
    names = DataType.fromDDL(result_schema).names

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(texts), names)

    results = map_column(
        column(text_col).cast("string"), compute_struct, result_schema, slice_bytes
    )
    return df.withColumns({name: results[name] for name in names})


def chunk_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split one task's vector into ``VECTOR_CHUNK_SCHEMA`` rows for :func:`sum_vectors`."""
    starts = np.arange(0, len(vector), _CHUNK_LENGTH, dtype=np.int32)
    chunks = list_array(vector.astype(np.float64), np.append(starts, len(vector)))
    return pa.record_batch({"start": starts, "part": chunks})


def sum_vectors(chunks_df: DataFrame, length: int) -> np.ndarray:
    """Sum per-task vectors in two stages, so the driver collects only one vector. Empty input returns zeros."""
    reducer_id = F.expr(f"spark_partition_id() DIV {_TASKS_PER_REDUCER}")
    repartitioned_df = chunks_df.withColumn("adder", reducer_id).repartition(
        "start", "adder"
    )
    elements_df = repartitioned_df.select("start", F.posexplode("part"))
    sums = (
        elements_df.groupBy(F.expr("start + pos AS place"))
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    total = np.zeros(length)
    total[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return total
