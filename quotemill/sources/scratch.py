"""Temporary tables scoped to one step of a job."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import new_scratch_folder
from quotemill.sources.folders import Folder

# Writes a DataFrame to shared storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet in a shared scratch folder, deleted on exit.

    Unlike a checkpoint, Parquet supports column pruning, splits reads by data size, and gives the planner
    size statistics. Any result used after the block must be checkpointed inside it.
    """
    folder = Folder(spark, new_scratch_folder(spark, label))

    def materialize(rows: DataFrame) -> DataFrame:
        path = (folder / uuid.uuid4().hex).path
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        folder.remove()


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table, so that grouping or joining by ``key`` needs no shuffle.

    Spark supports bucketing only for catalog tables, so the table is registered under a unique name and dropped
    on exit. Any result used after the block must be checkpointed inside it.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    folder = Folder(spark, new_scratch_folder(spark, "buckets")).absolute()
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    try:
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=folder.path
        )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()
