"""The asset dimension: one row per asset type and symbol, with the latest name and a stable surrogate key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from quotemill.jobs import job
from quotemill.operators.constraints import (
    find_missing_values,
    find_invalid_values,
    enforce_constraints,
    find_duplicate_keys,
)
from quotemill.operators.keyed import deduplicate_by_max, upsert
from quotemill.operators.ranking import with_global_row_number
from quotemill.plans.warehouse.staged import read_staged
from quotemill.schemas import ASSET_DIM, ASSET_KEY
from quotemill.session import checkpointed
from quotemill.settings import ASSET_TYPES, require_asset_type
from quotemill.sources.warehouse import Warehouse

REQUIRED_ASSET_COLUMNS = ("asset_id", *ASSET_KEY)
NAME_PRECEDENCE = ("ingestion_time", "name")


@job
def upsert_asset_dim(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Upsert all staged crypto and stock assets into the dimension, and return it with an ``is_new`` flag.

    With ``strict``, a symbol staged with conflicting names fails the run before anything is written.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=[ASSET_DIM])
    staged = read_staged(spark, source)
    if strict:
        enforce_constraints({"conflicting_names": find_name_conflicts(staged)})
    previous_max_id = upsert_assets(wh, staged)
    assets = wh.table(ASSET_DIM).read()
    return assets.select(
        *ASSET_KEY,
        "asset_id",
        "name",
        (col("asset_id") > previous_max_id).alias("is_new")
    )


def upsert_assets(wh: Warehouse, staged: DataFrame) -> int:
    """Upsert the staged assets with their latest names, and return the previous maximum ``asset_id``.

    New assets get sequential ids after that maximum, ordered by asset type and symbol, so retrying an
    interrupted run assigns the same ids. If no asset is new or renamed, the table is not rewritten.
    """
    dimension = wh.table(ASSET_DIM, audit=_validate_assets)
    existing = dimension.read()
    max_id = existing.agg(zeroifnull(F.max("asset_id"))).first()[0]
    # Row numbering reads its input twice, so checkpoint to avoid repeating the join with the full dimension.
    changes = checkpointed(
        detect_asset_changes(existing, staged).withColumn(
            "is_known", col("asset_id").isNotNull()
        )
    )
    if changes.isEmpty():
        dimension.create()
    else:
        numbered = with_global_row_number(changes, ["is_known", *ASSET_KEY])
        changes_with_ids = numbered.withColumn(
            "asset_id", coalesce("asset_id", col("position") + max_id)
        )
        dimension.rewrite(
            lambda assets: upsert(
                assets, ASSET_DIM.conform(changes_with_ids), ASSET_DIM.keys
            )
        )
    return max_id


def detect_asset_changes(assets: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged assets that are new (null ``asset_id``) or whose name changed, including to null."""
    latest = deduplicate_by_max(
        staged.select(*ASSET_KEY, *NAME_PRECEDENCE), ASSET_KEY, NAME_PRECEDENCE
    )
    joined = latest.join(
        assets.withColumnRenamed("name", "stored_name"), list(ASSET_KEY), "left"
    )
    is_changed = col("asset_id").isNull() | ~col("name").eqNullSafe(col("stored_name"))
    return joined.filter(is_changed).select(*ASSET_DIM.column_names)


def find_name_conflicts(staged: DataFrame) -> DataFrame:
    """Return the assets staged with multiple distinct names, including null. ``copies`` is the number of names."""
    return find_duplicate_keys(staged.select(*ASSET_KEY, "name").distinct(), ASSET_KEY)


def filter_by_asset_type(df: DataFrame, asset_type: str) -> DataFrame:
    """Filter to one asset type. Raises ``ValueError`` unless ``asset_type`` is crypto or stock."""
    return df.filter(col("asset_type") == require_asset_type(asset_type))


def with_asset_ids(df: DataFrame, assets: DataFrame, how: str = "inner") -> DataFrame:
    """Look up ``asset_id`` by asset type and exact symbol."""
    return df.join(assets.select("asset_id", *ASSET_KEY), list(ASSET_KEY), how)


def with_asset_columns(
    df: DataFrame, assets: DataFrame, *column_names: str
) -> DataFrame:
    """Add the given dimension columns by joining on ``asset_id``.

    The dimension grows with the market, so Spark is left to decide from its size whether to broadcast it.
    """
    return df.join(assets.select("asset_id", *column_names), "asset_id")


def _validate_assets(assets: DataFrame) -> None:
    enforce_constraints(
        {
            "dim_required": find_missing_values(assets, REQUIRED_ASSET_COLUMNS),
            "dim_type": find_invalid_values(assets, "asset_type", ASSET_TYPES),
            "dim_unique_id": find_duplicate_keys(assets, ASSET_DIM.keys),
            "dim_unique_symbol": find_duplicate_keys(assets, ASSET_KEY),
        }
    )
