"""Readers for input tables.

A *source* is a folder with one Parquet file or folder per table, named ``<table>.parquet``. A
warehouse has the same layout, so every job can read one as its source.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import TableSpec
from quotemill.sources.folders import Folder
from quotemill.sources.table import Table

FILES_PER_BATCH_SETTING = "spark.quotemill.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000


def open_table(spark: SparkSession, source: str, spec: TableSpec) -> Table:
    """Open a table in ``source``, raising ``FileNotFoundError`` if it does not exist."""
    table = Table(Folder(spark, str(source)), spec)
    if not table.exists():
        raise FileNotFoundError(f"no table at {table.folder.path}")
    return table


def read_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """Read a whole table with its declared schema."""
    return open_table(spark, source, spec).read()


def read_table_between(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    start: datetime,
    end: datetime | None = None,
) -> DataFrame:
    """Read rows with timestamps from ``start`` to ``end`` inclusive, pruning other date partitions."""
    return open_table(spark, source, spec).read_between(start, end)


def stream_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """Read a table as a file stream that processes each existing or new file once."""
    folder, _, name = open_table(spark, source, spec).folder.path.rpartition("/")
    reader = spark.readStream.schema(spec.schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=spark.conf.get(
            FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
        ),
    )
    # The file source requires a literal path to be a folder, but a glob can also match a single file.
    return reader.parquet(f"{folder}/{{{name}}}")
