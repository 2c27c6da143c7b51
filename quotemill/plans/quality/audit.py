"""Constraint checks for the warehouse and its inputs, since Parquet does not enforce constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit

from quotemill.jobs import job
from quotemill.operators.constraints import (
    find_missing_values,
    find_orphans,
    find_invalid_values,
    find_duplicate_keys,
    find_rows_with_duplicate_keys,
)
from quotemill.operators.keyed import union_all
from quotemill.plans.warehouse.assets import (
    REQUIRED_ASSET_COLUMNS,
    find_name_conflicts,
    filter_by_asset_type,
)
from quotemill.plans.warehouse.load import find_tick_conflicts
from quotemill.plans.warehouse.staged import read_staged
from quotemill.schemas import (
    ASSET_DIM,
    ASSET_KEY,
    COMPANIES,
    CRYPTO_TICKERS,
    PRICE_FACT,
    STOCK_OHLCV,
    TEXT,
    UNIVERSE,
    TableSpec,
    columns,
)
from quotemill.settings import ASSET_TYPES, CRYPTO, STOCK
from quotemill.sources.inputs import read_table
from quotemill.sources.json_files import to_json_record
from quotemill.sources.warehouse import Warehouse

VIOLATIONS = TableSpec("constraint_violations", columns(rule=TEXT, record=TEXT))


class AuditedTable(NamedTuple):
    """A table's rows and a mapping from each rule name to the rows that violate it."""

    rows: DataFrame
    offenders: Mapping[str, DataFrame]


@job
def warehouse_constraint_audit(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count the rows that violate each required-value, domain, unique-key and foreign-key constraint.

    The violating rows are stored as JSON in ``constraint_violations``.
    """
    tables = build_audited_tables(spark, source)
    violations_table = Warehouse(spark, warehouse).table(VIOLATIONS)
    violations_table.replace(
        union_all(
            invalid_df.select(
                lit(rule).alias("rule"),
                to_json_record(*invalid_df.columns).alias("record"),
            )
            for table in tables
            for rule, invalid_df in table.offenders.items()
        )
    )
    row_count_dfs = (
        table.rows.agg(count("*").alias("checked")).withColumn(
            "rule", explode(lit(list(table.offenders)))
        )
        for table in tables
    )
    counts_df = union_all(
        [*row_count_dfs, violations_table.read().select("rule", lit(1).alias("bad"))]
    )
    return counts_df.groupBy("rule").agg(
        F.max("checked").alias("checked_rows"), count("bad").alias("bad_rows")
    )


@job
def load_conflict_report(spark: SparkSession, source: str) -> DataFrame:
    """List the symbols whose conflicting source rows would make a strict load fail."""
    return find_load_conflicts(
        read_staged(spark, source), read_table(spark, source, COMPANIES)
    )


def build_audited_tables(spark: SparkSession, source: str) -> list[AuditedTable]:
    """Apply all warehouse constraint checks to the tables in ``source``."""
    assets_df, fact_df, universe_df, companies_df, tickers_df, bars_df = (
        read_table(spark, source, spec)
        for spec in (
            ASSET_DIM,
            PRICE_FACT,
            UNIVERSE,
            COMPANIES,
            CRYPTO_TICKERS,
            STOCK_OHLCV,
        )
    )

    def find_symbol_key_violations(df: DataFrame) -> DataFrame:
        return find_missing_values(df, ["symbol"]).unionByName(
            find_rows_with_duplicate_keys(df, ["symbol"])
        )

    def find_unknown_assets(df: DataFrame, asset_type: str) -> DataFrame:
        return find_orphans(df, filter_by_asset_type(assets_df, asset_type), ["symbol"])

    dimension_rules = {
        "dim_required": find_missing_values(assets_df, REQUIRED_ASSET_COLUMNS),
        "dim_type": find_invalid_values(assets_df, "asset_type", ASSET_TYPES),
        "dim_unique": find_rows_with_duplicate_keys(
            assets_df, ASSET_DIM.keys, ASSET_KEY
        ),
    }
    fact_rules = {
        "fact_required": find_missing_values(fact_df, PRICE_FACT.keys),
        "fact_unique": find_rows_with_duplicate_keys(fact_df, PRICE_FACT.keys),
        "fact_asset": find_orphans(fact_df, assets_df, ["asset_id"]),
    }
    ticker_rules = {
        "crypto_required": find_missing_values(tickers_df, ["id", "symbol"]),
        "crypto_asset": find_unknown_assets(tickers_df, CRYPTO),
    }
    bar_rules = {
        "stock_required": find_missing_values(bars_df, ["symbol", "datetime"]),
        "stock_asset": find_unknown_assets(bars_df, STOCK),
    }
    return [
        AuditedTable(assets_df, dimension_rules),
        AuditedTable(fact_df, fact_rules),
        AuditedTable(
            universe_df, {"universe_key": find_symbol_key_violations(universe_df)}
        ),
        AuditedTable(
            companies_df, {"company_key": find_symbol_key_violations(companies_df)}
        ),
        AuditedTable(tickers_df, ticker_rules),
        AuditedTable(bars_df, bar_rules),
    ]


def find_load_conflicts(staged_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Count conflicting names, ticks sharing a timestamp and duplicate company records, per conflict kind and symbol."""
    conflict_dfs = [
        find_name_conflicts(staged_df).withColumn(
            "kind", concat("asset_type", lit("_name"))
        ),
        find_tick_conflicts(staged_df).withColumn("kind", lit("crypto_tick")),
        find_duplicate_keys(
            companies_df.filter(col("symbol").isNotNull()), ["symbol"]
        ).withColumn("kind", lit("company")),
    ]
    return (
        union_all(conflict_dfs)
        .groupBy("kind", "symbol")
        .agg(F.sum("copies").alias("conflicts"))
    )
