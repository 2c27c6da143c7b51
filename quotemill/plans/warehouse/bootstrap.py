"""Warehouse initialization and Spark catalog registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.plans.warehouse.daily import DAILY_VIEW, DAILY_VIEW_QUERY
from quotemill.schemas import PRICE_FACT
from quotemill.session import run_together
from quotemill.sources.table import DAY_COLUMN, Table, to_sql_literal
from quotemill.sources.warehouse import CATALOG_SCHEMAS, Warehouse

_VIEW_SCHEMA = "dwh"


@job
def warehouse_bootstrap(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Import the six tables, register them and the daily view in the catalog, and list them with row counts.

    Existing objects are left unchanged, so this is idempotent and safe to run on every deployment.
    """
    specs = [spec for schema_specs in CATALOG_SCHEMAS.values() for spec in schema_specs]
    wh = Warehouse(spark, warehouse, source=source, adopt=specs)
    run_together(spark, *(wh.table(spec).create for spec in specs))
    register_catalog(wh)
    return build_catalog_inventory(wh)


def register_catalog(wh: Warehouse) -> None:
    """Register the schemas, external tables over the warehouse directories, and the daily view."""
    for schema, specs in CATALOG_SCHEMAS.items():
        location = to_sql_literal((wh.root / "_schemas" / schema).path)
        wh.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {wh.catalog_schema(schema)} LOCATION {location}"
        )
        for spec in specs:
            _register_table(wh.spark, wh.table(spec))
    query = DAILY_VIEW_QUERY.format(fact=wh.table(PRICE_FACT).catalog_name)
    wh.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {wh.catalog_schema(_VIEW_SCHEMA)}.{DAILY_VIEW} AS {query}"
    )


def build_catalog_inventory(wh: Warehouse) -> DataFrame:
    """List each registered table and view with its row count, queried through the catalog as a SQL user would."""
    objects = [
        (schema, spec.name, "table")
        for schema, specs in CATALOG_SCHEMAS.items()
        for spec in specs
    ]
    return union_all(
        wh.spark.table(f"{wh.catalog_schema(schema)}.{name}").select(
            lit(schema).alias("schema_name"),
            lit(name).alias("object_name"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for schema, name, kind in [*objects, (_VIEW_SCHEMA, DAILY_VIEW, "view")]
    )


def _register_table(spark: SparkSession, table: Table) -> None:
    if spark.catalog.tableExists(table.catalog_name):
        details = dict(
            spark.sql(f"DESCRIBE EXTENDED {table.catalog_name}")
            .drop("comment")
            .collect()
        )
        if not table.folder.is_at(details.get("Location")):
            raise ValueError(
                f"{table.catalog_name} belongs to another warehouse; give this one a catalog prefix"
            )
    else:
        partition_clause = (
            f"PARTITIONED BY ({DAY_COLUMN} DATE)" if table.spec.dated_by else ""
        )
        spark.sql(
            f"CREATE TABLE {table.catalog_name} ({table.spec.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {to_sql_literal(table.folder.path)}"
        )
    table.refresh_catalog()
