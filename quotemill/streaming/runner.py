"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from quotemill.operators.keyed import union_all
from quotemill.schemas import TableSpec
from quotemill.session import cached
from quotemill.sources.inputs import stream_table
from quotemill.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def multiplex_streams(
    spark: SparkSession, source: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Union tables into one stream so they share micro-batches. Each is nested in a struct column named after it."""
    return union_all(
        stream_table(spark, source, spec).select(struct("*").alias(spec.name))
        for spec in specs
    )


def demultiplex_stream(df: DataFrame) -> list[DataFrame]:
    """Split a ``multiplex_streams`` stream, or one of its micro-batches, into one DataFrame per table."""
    return [df.filter(col(name).isNotNull()).select(f"{name}.*") for name in df.columns]


def run_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    house: Warehouse,
    checkpoint_name: str,
    every: timedelta | None,
) -> None:
    """Call ``handler(house, batch_df, batch_id)`` for each micro-batch. The last batch may be replayed on restart."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(house, batch_df, batch_id)

    run_stream(
        stream.writeStream.foreachBatch(process_cached_batch),
        house,
        checkpoint_name,
        every,
    )


def run_stream(
    writer: DataStreamWriter,
    house: Warehouse,
    checkpoint_name: str,
    every: timedelta | None,
) -> None:
    """Run a streaming query, checkpointed in the warehouse under ``checkpoint_name``.

    ``every`` is the trigger interval. If it is None, the query processes all available input and stops.
    """
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    query = writer.option(
        "checkpointLocation", (house.root / "_streams" / checkpoint_name).path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
