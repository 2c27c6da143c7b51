"""Helpers for applying vectorized NumPy and Arrow functions to a column in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code needs about 30x the block size in working memory. Only a single oversized value can exceed the limit.
BLOCK_SIZE = 1 << 20
BLOCK_ROWS = 1024

# Spark's default batches (up to 64 MB) are held in several copies, off-heap and in the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "7m"

Columns = Sequence[pa.Array | np.ndarray | list]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` has at most ``size`` bytes or list elements per block."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
        max_rows = max(BLOCK_ROWS, BLOCK_ROWS * size // BLOCK_SIZE)
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def get_block_texts(block: pa.RecordBatch) -> pa.Array:
    """Return the block's ``text`` column with nulls replaced by empty strings."""
    return block.column("text").fill_null("")


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text``, which Spark tolerates but Python rejects."""
    return docs.withColumn("text", make_valid_utf8(col("text").cast("string")))


def make_batch_builder(schema_ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a serializable function that builds a record batch with the given Spark schema from columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    return build_batch


def map_blocks(
    df: DataFrame,
    column: str,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Columns],
    size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows, without a shuffle."""
    build_batch = make_batch_builder(schema_ddl)
    return _apply_in_blocks(
        df, column, size, lambda block: build_batch(func(block)), schema_ddl
    )


def add_columns(
    df: DataFrame,
    column: str,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Append the columns that ``func`` computes for each block, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(schema_ddl)
    build_batch = make_batch_builder(schema_ddl)
    base_df = df.drop(*added_schema.names)

    def append_columns(block: pa.RecordBatch) -> pa.RecordBatch:
        computed = build_batch(func(block))
        return pa.RecordBatch.from_arrays(
            block.columns + computed.columns, block.schema.names + computed.schema.names
        )

    return _apply_in_blocks(
        base_df,
        column,
        BLOCK_SIZE,
        append_columns,
        StructType([*base_df.schema, *added_schema]),
    )


def _apply_in_blocks(
    df: DataFrame,
    column: str,
    size: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block. Sets a small Arrow batch size limit on the session unless one is configured."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_SIZE)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, blocks(batches, column, size))
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must bound the group size."""
    build_batch = make_batch_builder(schema_ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema_ddl
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    schema_ddl: str,
    func: Callable[[pa.Table, pa.Table], Columns],
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` as in ``map_groups``. Either group may be empty."""
    build_batch = make_batch_builder(schema_ddl)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_batches([build_batch(func(left, right))]),
        schema_ddl,
    )


def cache_on_workers[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Return a getter that shares one copy of ``value``, including its cached state, across a Python worker's tasks.

    A worker retains a broadcast value until it runs a task that does not use it. New workers start with a cold cache.
    """
    broadcast_cache = spark.sparkContext.broadcast({})
    return lambda: broadcast_cache.value.setdefault("value", value)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    ), lengths_to_offsets(lengths)
