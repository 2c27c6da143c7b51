"""The warehouse: a root folder containing the tables, the raw archive and published snapshots."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import (
    ASSET_DIM,
    COMPANIES,
    CRYPTO_TICKERS,
    PRICE_FACT,
    STOCK_OHLCV,
    UNIVERSE,
    TableSpec,
)
from quotemill.session import new_scratch_folder
from quotemill.sources.archive import RawArchive
from quotemill.sources.folders import Folder
from quotemill.sources.inputs import read_table
from quotemill.sources.snapshots import SnapshotStore
from quotemill.sources.table import Validator, Table

# Tables exposed to SQL users, grouped by catalog schema.
CATALOG_SCHEMAS = {
    "config": (COMPANIES, UNIVERSE),
    "stage": (CRYPTO_TICKERS, STOCK_OHLCV),
    "dwh": (ASSET_DIM, PRICE_FACT),
}
_SCHEMA_BY_TABLE = {
    spec.name: schema for schema, specs in CATALOG_SCHEMAS.items() for spec in specs
}

# Schema prefix for isolating warehouses that share a catalog: "test_" gives test_dwh.asset_dim.
CATALOG_PREFIX_SETTING = "spark.quotemill.catalogPrefix"

STAR_SCHEMA = (ASSET_DIM, PRICE_FACT)


class Warehouse:
    """The warehouse at ``root``, or a scratch warehouse in the session's shared folder.

    Tables in ``adopt`` that do not exist in the warehouse yet are seeded from ``source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        source: str | None = None,
        adopt: Collection[TableSpec] = (),
    ):
        self.spark = spark
        self.root = Folder(
            spark, str(root or new_scratch_folder(spark, "warehouse"))
        ).absolute()
        if not root:
            logging.getLogger(__name__).info(
                "no warehouse given; this run stores its tables in %s", self.root.path
            )
        self.archive = RawArchive(self.root / "raw")
        self.snapshots = SnapshotStore(self.root / "snapshots")
        self._source = source
        self._adopted = {spec.name: spec for spec in adopt}
        # A scratch warehouse gets a unique prefix so that its catalog names do not collide with production.
        self._catalog_prefix = (
            spark.conf.get(CATALOG_PREFIX_SETTING, "")
            if root
            else f"trial_{self.root.path[-12:]}_"
        )

    def catalog_schema(self, schema: str) -> str:
        """Return the prefixed name of ``schema`` in the Spark catalog."""
        return self._catalog_prefix + schema

    def table(self, spec: TableSpec, audit: Validator | None = None) -> Table:
        """Open a table. ``audit`` validates the rows of each rewrite before they are published."""
        seed_df = None
        if spec.name in self._adopted and not Table(self.root, spec).exists():
            seed_df = read_table(self.spark, self._source, self._adopted[spec.name])
        schema = _SCHEMA_BY_TABLE.get(spec.name)
        return Table(
            self.root,
            spec,
            seed_df,
            audit,
            schema and f"{self.catalog_schema(schema)}.{spec.name}",
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the result table ``name`` with ``df``, and return a DataFrame that reads it back."""
        table = self.table(TableSpec(name, df.schema))
        table.replace(df)
        return table.read()
