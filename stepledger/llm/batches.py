"""Helpers for running NumPy code over DataFrame columns in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepledger.functions.names import temp_column_name

# Small enough that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def add_arrow_columns(
    df: DataFrame,
    schema: str,
    compute_fn: Callable[..., Mapping],
    *input_cols: Column,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to Arrow arrays of ``input_cols``.

    Only the input columns are serialized to Python. Each call receives whole rows, with about ``slice_size``
    bytes or list elements in its first input, and returns one array per new column.
    """
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            batch[row_slice].flatten()
            for row_slice in slice_by_size(batch.field(0), slice_size)
        ]
        return pa.concat_arrays(
            [
                _build_record_batch(compute_fn(*chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic; otherwise a filter on its output would make Spark evaluate it twice.
    batch_udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = temp_column_name("result")
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    result_df = df.withColumn(result_col, batch_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def flat_map_texts(
    df: DataFrame,
    schema: str | StructType,
    compute_fn: Callable[[pa.RecordBatch], Mapping],
) -> DataFrame:
    """Map each slice of ``df``, sized by its ``text`` column, to zero or more rows matching ``schema``."""
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], SLICE_BYTES):
                yield _build_record_batch(compute_fn(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def slice_by_size(values: pa.Array, target_size: int) -> list[slice]:
    """Split a string or list array into row slices. Only a slice's last row can push it over ``target_size``."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_size, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    ]


def to_list_array(
    values, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Build a list array in which row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a numeric list array and the row index of each element."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), np.repeat(
        np.arange(len(list_array)), lengths
    )


def _build_record_batch(columns: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    def to_typed_array(values, data_type):
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap Arrow batches at 4 MB unless the session sets a limit, since output can be several times larger."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, str(4 * 2**20))
