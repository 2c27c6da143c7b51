"""Lossless JSON serialization that preserves nulls, non-ASCII text and microsecond precision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, to_json, when
from pyspark.sql.types import StructType

from quotemill.functions import ColumnLike, as_column
from quotemill.sources.folders import Folder

# By default Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_record(*fields: str) -> Column:
    """Serialize the given columns as one JSON object."""
    return to_json(struct(*fields), LOSSLESS_JSON_OPTIONS)


def collect_json_array(record: Column, order_by: ColumnLike) -> Column:
    """Aggregate a group of bounded size into a sorted JSON array, dropping rows with a null ``order_by``."""
    order_by = as_column(order_by)
    entries = collect_list(
        when(
            order_by.isNotNull(),
            struct(order_by.alias("order"), record.alias("record")),
        )
    )
    return to_json(sort_array(entries)["record"], LOSSLESS_JSON_OPTIONS)


def write_json_records(df: DataFrame, folder: Folder) -> None:
    """Write ``df`` as JSON Lines in parallel, overwriting any existing output."""
    df.write.options(**LOSSLESS_JSON_OPTIONS).mode("overwrite").json(folder.path)


def read_json_records(folder: Folder, schema: StructType) -> DataFrame:
    """Read JSON Lines with a record or an array of records per line. A malformed line fails the read."""
    return (
        folder.spark.read.schema(schema)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(folder.path)
    )
