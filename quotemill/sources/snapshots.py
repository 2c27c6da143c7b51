"""Published snapshots: small precomputed results that dashboards fetch by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import StructType

from quotemill.operators.keyed import union_all
from quotemill.schemas import TEXT, columns
from quotemill.sources.folders import Folder
from quotemill.sources.json_files import (
    collect_json_array,
    to_json_record,
    read_json_records,
)

# Cache keys are one of these prefixes followed by an asset class or scope.
LATEST_BATCH_PREFIX = "asset:latest_batch:"
TOP_MOVERS = "asset:top_movers:"


@dataclass(frozen=True)
class SnapshotStore:
    """JSON files partitioned by ``cache_key``. Publishing overwrites only the given keys."""

    folder: Folder

    def publish_records(self, batches: Mapping[str, DataFrame]) -> None:
        """Publish batches of any size, one JSON record per line."""
        line_dfs = [
            df.select(
                lit(key).alias("cache_key"), to_json_record(*df.columns).alias("line")
            )
            for key, df in batches.items()
        ]
        # Add a blank line per key so that an empty batch still overwrites its partition. Readers skip blank lines.
        self._replace(
            union_all(
                [*line_dfs, self._key_rows(list(batches)).withColumn("line", lit(""))]
            )
        )

    def publish_lists(self, keys: Sequence[str], entries_df: DataFrame) -> None:
        """Publish short lists as one JSON array per key, sorted by ``position``. Keys without entries get ``[]``."""
        record = struct(*(name for name in entries_df.columns if name != "cache_key"))
        padded_df = union_all([entries_df, self._key_rows(keys)])
        self._replace(
            padded_df.groupBy("cache_key").agg(
                collect_json_array(record, "position").alias("line")
            )
        )

    def read(self, keys: Sequence[str], schema: StructType) -> DataFrame:
        """Read the records for ``keys``, including the ``cache_key`` column."""
        records_df = read_json_records(
            self.folder, StructType([*schema, *columns(cache_key=TEXT)])
        )
        return records_df.filter(col("cache_key").isin(*keys))

    def _key_rows(self, keys: Sequence[str]) -> DataFrame:
        return self.folder.spark.range(1, numPartitions=1).select(
            explode(lit(list(keys))).alias("cache_key")
        )

    def _replace(self, lines_df: DataFrame) -> None:
        writer = (
            lines_df.write.partitionBy("cache_key")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.text(self.folder.path)
