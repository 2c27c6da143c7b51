"""Archive of unmodified feed payloads, partitioned by source and ingest date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit

from quotemill.functions.instants import utc_date
from quotemill.schemas import DATE, RAW_PAYLOADS, columns
from quotemill.sources.folders import Folder

_ARCHIVE_SPEC = RAW_PAYLOADS.extended(columns(ingest_date=DATE))
_PARTITION_COLUMNS = ("source", "ingest_date")


@dataclass(frozen=True)
class RawArchive:
    """An append-only store of payloads, from which any load can be replayed."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read all archived payloads, including the ``ingest_date`` partition column."""
        archived_df = self.folder.spark.read.schema(_ARCHIVE_SPEC.schema).parquet(
            self.folder.path
        )
        # Source is never null, but Spark reads an empty-string partition value back as null.
        return archived_df.withColumn("source", coalesce("source", lit(""))).select(
            *_ARCHIVE_SPEC.column_names
        )

    def add(self, payloads_df: DataFrame) -> None:
        """Append payloads whose id is not archived yet. Only the batch's date partitions are checked."""
        new_df = payloads_df.select(
            *RAW_PAYLOADS.column_names, utc_date("received_at").alias("ingest_date")
        )
        if self.folder.exists():
            days = new_df.agg(collect_set("ingest_date")).first()[0]
            new_df = new_df.join(
                self.read().filter(col("ingest_date").isin(days)),
                "payload_id",
                "left_anti",
            )
        new_df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
            *_PARTITION_COLUMNS
        ).mode("append").parquet(self.folder.path)
