"""A Parquet table with file-level appends and merges, and recovery from interrupted writes.

Rewrites follow write-audit-publish. New rows are written once, to a draft folder beside the table, and
validated there. Publishing only renames files: draft files move into the table, then the files they replace
move to ``_retired``, so the table is never empty or missing rows. If publishing is interrupted, readers
use the approved draft and its manifest of replaced files, and the next writer completes the publish.

Retired files preserve the table's history. They are never deleted here; retention is up to the table's owner.

A table supports one writer at a time and requires a file system with atomic folder renames.
"""

import hashlib
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    greatest,
    least,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from quotemill.functions.instants import (
    as_utc,
    timestamp_literal,
    add_duration,
    utc_date,
)
from quotemill.operators.keyed import deduplicate_by_max, union_all, upsert
from quotemill.schemas import TableSpec
from quotemill.session import cached, checkpointed
from quotemill.sources.folders import Folder

DAY_COLUMN = "utc_date"

_DATA_FILE_GLOB = "[^._]*"

# Manifest file in a draft, listing the existing files that the draft replaces.
_BACKUP_FOLDER = "_replaced"

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# ``None`` selects the partition of rows with a null timestamp.
Days = Collection[date | None]
Transform = Callable[[DataFrame], DataFrame]
Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Table:
    """The table defined by ``spec`` and stored under ``root``.

    Before the first write, reads return ``seed``, or no rows if there is none. The first write stores the
    seed together with its own changes, so importing existing rows needs no separate copy. ``audit``
    validates the rows of every rewrite before they are published, and raises to reject them.
    """

    root: Folder
    spec: TableSpec
    seed: DataFrame | None = None
    audit: Validator | None = None
    catalog_name: str | None = None

    @property
    def folder(self) -> Folder:
        return self.root / f"{self.spec.name}.parquet"

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only the given UTC dates. Files in other partitions are not listed."""
        if not self.exists():
            empty_df = self.spec.empty(self.root.spark)
            df = empty_df if self.seed is None else union_all([empty_df, self.seed])
        elif attempt := self._stopped_attempt():
            df = self._scan(*self._files_after(attempt / "approved", days))
        elif partitions := _list_partitions(self.folder):
            return self._scan(
                *(
                    folder
                    for day, folder in partitions.items()
                    if days is None or day in days
                )
            )
        else:
            df = self._scan(self.folder)
        return (
            df
            if days is None
            else df.filter(_day_filter(utc_date(self.spec.dated_by), days))
        )

    def read_between(
        self, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows with timestamps from ``start`` to ``end`` inclusive."""
        start_day = as_utc(start).date() if start else date.min
        end_day = as_utc(end).date() if end else date.max
        stored_days = self.days()
        ts_col = col(self.spec.dated_by)
        df = self.read(
            {day for day in stored_days if start_day <= day <= end_day}
            if stored_days
            else None
        )
        df = df.filter(ts_col >= timestamp_literal(start)) if start else df
        return df.filter(ts_col <= timestamp_literal(end)) if end else df

    def read_near(
        self, df: DataFrame, ts_col: str, margin: timedelta = timedelta()
    ) -> DataFrame:
        """Read a superset of the rows within ``margin`` (under 12 hours) of any ``ts_col`` value in ``df``."""
        lower = add_duration(ts_col, -margin)
        upper = add_duration(ts_col, margin)
        days, min_micros, max_micros = df.agg(
            array_union(collect_set(utc_date(lower)), collect_set(utc_date(upper))),
            unix_micros(F.min(lower)),
            unix_micros(F.max(upper)),
        ).first()
        bounds = (
            timestamp_micros(lit(micros).cast("long"))
            for micros in (min_micros, max_micros)
        )
        return self.read(days).filter(col(self.spec.dated_by).between(*bounds))

    def read_ranges(self, ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Read a superset of the rows within any ``start_col`` to ``end_col`` interval in ``ranges``."""
        stored_days = self.days()
        if not stored_days:
            return self.read()
        start_day = greatest(utc_date(start_col), lit(min(stored_days)))
        end_day = least(utc_date(end_col), lit(max(stored_days)))
        day_ranges = (
            ranges.filter(start_day <= end_day)
            .groupBy(start_day)
            .agg(F.max(end_day))
            .collect()
        )
        return self.read(
            {
                day
                for day in stored_days
                if any(start <= day <= end for start, end in day_ranges)
            }
        )

    def days(self) -> set[date]:
        """Return the non-null partition dates, including those of an approved draft."""
        attempt = self._stopped_attempt()
        return set(
            filter(
                None,
                _list_partitions(self.folder)
                | (_list_partitions(attempt / "approved") if attempt else {}),
            )
        )

    def versions(self) -> dict[date, str]:
        """Hash each partition's file names. Spark names files uniquely per write, so the hash changes with the data."""
        attempt = self._stopped_attempt()
        files = (
            [file.path for file in self._files_after(attempt / "approved")]
            if attempt
            else _list_data_files(self.folder)
        )
        names_by_partition: dict[str, list[str]] = {}
        for *_, partition, name in (f"/{file}".split("/") for file in files):
            names_by_partition.setdefault(partition, []).append(name)
        listings = {
            day: " ".join(sorted(names_by_partition.get(_partition_name(day), [])))
            for day in self.days()
        }
        return {
            day: hashlib.sha256(listing.encode()).hexdigest()
            for day, listing in listings.items()
        }

    def days_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct UTC partition dates of ``df``. Dates have low cardinality, so collecting is safe."""
        return {
            day
            for (day,) in df.select(utc_date(self.spec.dated_by)).distinct().collect()
        }

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. A key's timestamp never changes, so few files are read."""
        if self.seed is None and not self.exists():
            return df
        return df.join(
            self.read_near(df, self.spec.dated_by), list(self.spec.keys), "left_anti"
        )

    def create(self) -> None:
        """Create the table from its seed, or empty if there is none. An existing table keeps its rows."""
        self.rewrite_days(lambda seed_df: seed_df, days=())

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table, so that repeated or resumed runs are idempotent."""
        self._prepare_to_write()
        new_df = self.unseen(self.spec.conform(df))
        if self.folder.exists():
            self._writer(self._arranged(new_df)).mode("append").parquet(
                self.folder.path
            )
            self.refresh_catalog()
        else:
            self.rewrite(lambda seed_df: seed_df.unionByName(new_df))

    def upsert(self, df: DataFrame) -> None:
        """Replace the existing rows for every key in ``df``, and insert the new keys."""
        if self.seed is None and not self.exists():
            self.replace(df)
            return
        # Spark does not split skewed keys in the last stage of a cached plan, so end the plan with a plain shuffle.
        with cached(self.spec.conform(df).hint("rebalance")) as incoming_df:
            # Materialize the cache so that Spark knows its actual size and broadcasts the keys only if they are small.
            incoming_df.count()
            self.rewrite(
                lambda existing_df: upsert(existing_df, incoming_df, self.spec.keys),
                touching=incoming_df,
            )

    def merge(self, df: DataFrame) -> None:
        """Upsert into a date-partitioned table with unique keys, rewriting only files that contain changed rows.

        New keys are written to new files, and unchanged incoming rows are skipped.
        """
        self._prepare_to_write()
        keys = list(self.spec.keys)
        row_struct = struct(*self.spec.column_names)
        if not self.exists():
            # With a seed, checkpoint the input because it is used twice: to drop the replaced rows and to insert.
            updates_df = (
                self.spec.conform(df)
                if self.seed is None
                else checkpointed(self.spec.conform(df))
            )
            self.rewrite(lambda seed_df: upsert(seed_df, updates_df, keys))
            return
        with cached(self.spec.conform(df).hint("rebalance")) as incoming_df:
            files = _list_data_files(self.folder, self.days_of(incoming_df))
            relative_path = (
                substring_index("_metadata.file_path", "/", -2) if files else lit("")
            )
            existing_df = self._scan_files(files).select(
                *keys, row_struct.alias("_stored"), relative_path.alias("_file")
            )
            joined_df = incoming_df.join(
                existing_df.join(incoming_df, keys, "left_semi"), keys, "left"
            )
            changed_df = checkpointed(
                joined_df.filter(~row_struct.eqNullSafe(col("_stored"))).drop("_stored")
            )
        if affected_files := {
            file for (file,) in changed_df.select("_file").distinct().collect()
        }:
            replaced_files = sorted(affected_files - {None})
            self._replace_files(
                replaced_files,
                upsert(
                    self._scan_files(replaced_files), changed_df.drop("_file"), keys
                ),
            )

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, rewriting only the partitions where they differ."""
        column_names = self.spec.column_names
        signed_dfs = (
            df.select(*column_names, lit(sign).alias("_sign"))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        diff_df = checkpointed(
            union_all(signed_dfs)
            .groupBy(*column_names)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign <> 0")
        )
        added_df = diff_df.filter("_sign > 0").drop("_sign")
        keys = list(self.spec.keys)
        self.rewrite(
            lambda existing_df: existing_df.join(
                diff_df, keys, "left_anti"
            ).unionByName(added_df),
            touching=diff_df,
        )

    def merge_greatest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Idempotently merge ``df``, keeping the existing or incoming row with the greatest ``order_by`` per key.

        If the key includes the timestamp, most incoming keys are new, so the merge is per file instead of per partition.
        """
        df, keys = self.spec.conform(df), list(self.spec.keys)
        if self.spec.dated_by in keys and self.exists():
            self._prepare_to_write()
            matched_df = self.read_near(df, self.spec.dated_by).join(
                df, keys, "left_semi"
            )
            self.merge(deduplicate_by_max(matched_df.unionByName(df), keys, order_by))
        else:
            self.rewrite(
                lambda existing_df: deduplicate_by_max(
                    existing_df.unionByName(df), keys, order_by
                ),
                touching=df,
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.rewrite(lambda _: df)

    def rewrite(self, transform: Transform, touching: DataFrame | None = None) -> None:
        """Replace the existing rows with the result of applying ``transform`` to them.

        With ``touching``, only the date partitions of those rows are read and written, so ``transform``
        must be a no-op for all other partitions.
        """
        prune_partitions = touching is not None and self.spec.dated_by and self.exists()
        self.rewrite_days(
            transform, self.days_of(touching) if prune_partitions else None
        )

    def rewrite_days(self, transform: Transform, days: Days | None) -> None:
        """Rewrite the given date partitions, or all if ``days`` is ``None``. The first write always covers all."""
        self._prepare_to_write()
        if not self.exists():
            self._replace_files([], transform(self.read()))
        elif days is None or days:
            self._replace_files(
                _list_data_files(self.folder, days), transform(self.read(days))
            )

    def refresh_catalog(self) -> None:
        """Make new partitions and files visible to SQL readers, if the table is registered in the catalog."""
        catalog = self.root.spark.catalog
        if self.catalog_name and catalog.tableExists(self.catalog_name):
            if self.spec.dated_by:
                catalog.recoverPartitions(self.catalog_name)
            catalog.refreshTable(self.catalog_name)

    @property
    def _attempts(self) -> Folder:
        return self.root / "_drafts" / self.spec.name

    def _stopped_attempt(self) -> Folder | None:
        """Return the write attempt that was interrupted while publishing, if any."""
        attempts = (self._attempts / name for name in self._attempts.names())
        return next(
            (attempt for attempt in attempts if (attempt / "approved").exists()), None
        )

    def _prepare_to_write(self) -> None:
        if self.spec.dated_by and (
            self.folder.is_file() or self.folder.names("*.parquet")
        ):
            raise ValueError(
                f"{self.folder.path} is not laid out by day; import it into a new warehouse first"
            )
        if attempt := self._stopped_attempt():
            self._publish(attempt)

    def _replace_files(self, replaced_files: Sequence[str], df: DataFrame) -> None:
        if self.folder.is_file():
            raise ValueError(
                f"{self.folder.path} is a single file; import it into a new warehouse first"
            )
        attempt = self._attempts / uuid.uuid4().hex
        draft = attempt / "draft"
        try:
            self._writer(self._arranged(df)).parquet(draft.path)
            if self.audit:
                self.audit(self._scan(draft))
        except Exception:
            attempt.remove()
            raise
        if self.exists():
            (draft / _BACKUP_FOLDER).write_text("\n".join(replaced_files))
            draft.rename(attempt / "approved")
            self._publish(attempt)
        else:
            draft.rename(self.folder)
        attempt.remove()

    def _publish(self, attempt: Folder) -> None:
        """Move the approved files into the table and retire the replaced ones. Safe to retry from any point.

        SQL readers are unaware of drafts. For an unpartitioned table, such as the dimension, the catalog
        therefore points to a full temporary copy while files move, and stays there if the run is interrupted.
        """
        draft = attempt / "approved"
        retired = self.root / "_retired" / self.spec.name
        needs_temp_copy = self._is_declared() and not self.spec.dated_by
        if needs_temp_copy:
            temp_copy = attempt / uuid.uuid4().hex
            self.read().write.parquet(temp_copy.path)
            self._point_catalog_at(temp_copy)
        for file in _list_data_files(draft):
            (draft / file).rename(self.folder / file)
        for file in (draft / _BACKUP_FOLDER).read_text().splitlines():
            if (self.folder / file).exists():
                (self.folder / file).rename(retired / file)
        if needs_temp_copy:
            self._point_catalog_at(self.folder)
        draft.rename(attempt / "published")
        self.refresh_catalog()

    def _is_declared(self) -> bool:
        return (
            bool(self.catalog_name)
            and self.root.spark.catalog.tableExists(self.catalog_name)
            and self._owns_name()
        )

    def _owns_name(self) -> bool:
        """False if the catalog's table of this name is another warehouse's."""
        details = (
            self.root.spark.sql(f"DESCRIBE EXTENDED {self.catalog_name}")
            .drop("comment")
            .collect()
        )
        location = Folder(self.root.spark, dict(details)["Location"])
        return self.folder.is_at(location.path) or self._attempts.is_at(
            location.parent.parent.path
        )

    def _point_catalog_at(self, folder: Folder) -> None:
        self.root.spark.sql(
            f"ALTER TABLE {self.catalog_name} SET LOCATION {to_sql_literal(folder.path)}"
        )
        self.root.spark.catalog.refreshTable(self.catalog_name)

    def _files_after(self, draft: Folder, days: Days | None = None) -> list[Folder]:
        """Return the current locations of the files that will make up the table once ``draft`` is published."""
        replaced_files = set((draft / _BACKUP_FOLDER).read_text().splitlines())
        live_files = set(_list_data_files(self.folder, days)) - replaced_files
        pending_files = set(_list_data_files(draft, days)) - live_files
        return [
            *(self.folder / file for file in live_files),
            *(draft / file for file in pending_files),
        ]

    def _scan_files(self, files: Sequence[str]) -> DataFrame:
        return self._scan(*(self.folder / file for file in files))

    def _scan(self, *folders: Folder) -> DataFrame:
        if not folders:
            return self.spec.empty(self.root.spark)
        df = self.root.spark.read.schema(self.spec.schema).parquet(
            *(folder.path for folder in folders)
        )
        return df.select(*self.spec.column_names)

    def _dated(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DAY_COLUMN, utc_date(self.spec.dated_by))
            if self.spec.dated_by
            else df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance for even file sizes: large date partitions are split across tasks, and small ones are coalesced."""
        df = self._dated(self.spec.conform(df))
        return (
            df.hint("rebalance", DAY_COLUMN)
            if self.spec.dated_by
            else df.hint("rebalance")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [DAY_COLUMN] if self.spec.dated_by else []
        sort_cols = [*partition_cols, *self.spec.keys]
        return (
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        ).write.partitionBy(*partition_cols)


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _day_filter(day_col: Column, days: Days) -> Column:
    in_days = day_col.isin(sorted(filter(None, days)))
    return in_days | day_col.isNull() if None in days else in_days


def _partition_name(day: date | None) -> str:
    return f"{DAY_COLUMN}={day or _NULL_PARTITION}"


def _list_partitions(folder: Folder) -> dict[date | None, Folder]:
    values = (name.partition("=")[2] for name in folder.names(f"{DAY_COLUMN}=*"))
    days = (
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in values
    )
    return {day: folder / _partition_name(day) for day in days}


def _list_data_files(folder: Folder, days: Days | None = None) -> list[str]:
    """List the relative paths of the data files in a table or draft, optionally limited to ``days``."""
    if not (partitions := _list_partitions(folder)):
        return folder.names(_DATA_FILE_GLOB)
    selected_days = (day for day in partitions if days is None or day in days)
    return [
        f"{_partition_name(day)}/{name}"
        for day in selected_days
        for name in partitions[day].names(_DATA_FILE_GLOB)
    ]
