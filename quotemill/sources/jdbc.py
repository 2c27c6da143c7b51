"""JDBC reader for migrating an existing warehouse from a relational database to Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.schemas import TIMESTAMP, LONG, TableSpec


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    spec: TableSpec,
    *,
    connections: int = 8,
    **options: str,
) -> DataFrame:
    """Read the database table ``table_name`` with the schema of ``spec``.

    The read is range-partitioned across ``connections`` on a timestamp or id column, and filters are
    pushed down to the database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def load(**read_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"url": url, "fetchsize": 10_000, **options, **read_options})
            .load()
        )

    partition_options = {}
    if column := _choose_partition_column(spec):
        bounds_df = load(
            query=f"SELECT min({column}) AS low, max({column}) AS high FROM {table_name}"
        )
        low, high = bounds_df.select(
            *(col(bound).cast("string") for bound in bounds_df.columns)
        ).first()
        if low is not None:
            partition_options = {
                "partitionColumn": column,
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": connections,
            }
    return spec.conform(load(dbtable=table_name, **partition_options))


def _choose_partition_column(spec: TableSpec) -> str | None:
    """Choose the JDBC partition column, preferring ``dated_by`` because it splits evenly even when ids are skewed."""
    return spec.dated_by or next(
        (field.name for field in spec.schema if field.dataType in (LONG, TIMESTAMP)),
        None,
    )
