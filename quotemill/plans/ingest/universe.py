"""Seed the stock universe from the company list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill.jobs import job
from quotemill.operators.constraints import (
    find_missing_values,
    enforce_constraints,
    find_duplicate_keys,
)
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.schemas import COMPANIES, TEXT, UNIVERSE, columns
from quotemill.sources.company_csv import read_company_csv
from quotemill.sources.warehouse import Warehouse

REJECTED_COMPANIES = COMPANIES.extended(
    columns(reason=TEXT), name="stock_universe_set_aside"
)


@job
def load_company_list(
    spark: SparkSession,
    source: str,
    *,
    csv_path: str,
    warehouse: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Load the company CSV into its raw table, upsert it into the stock universe and return the universe.

    Symbols in the CSV have their name and market cap overwritten, even with nulls; others are unchanged.
    Records with a null symbol and discarded duplicates are written to the rejects table with a reason.
    With ``strict``, either case fails the load instead. A value of the wrong type always fails the load.
    """
    house = Warehouse(spark, warehouse, source=source, adopt=[UNIVERSE])
    raw_table = house.table(COMPANIES, audit=_validate_symbols if strict else None)
    raw_table.replace(read_company_csv(spark, csv_path))

    companies = raw_table.read()
    deduped_companies = deduplicate_companies(companies)
    reason = when(col("symbol").isNull(), "missing_symbol").otherwise("repeated_symbol")
    house.table(REJECTED_COMPANIES).replace(
        companies.exceptAll(deduped_companies).withColumn("reason", reason)
    )

    universe_table = house.table(UNIVERSE)
    universe_table.upsert(deduped_companies.withColumnRenamed("shortname", "name"))
    return universe_table.read()


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Keep the record with the highest market cap per non-null symbol, breaking ties by descending short name."""
    return deduplicate_by_max(
        companies.filter(col("symbol").isNotNull()),
        ["symbol"],
        ["marketcap", "shortname"],
    )


def _validate_symbols(companies: DataFrame) -> None:
    enforce_constraints(
        {
            "missing_symbol": find_missing_values(companies, ["symbol"]),
            "repeated_symbol": find_duplicate_keys(
                companies.filter(col("symbol").isNotNull()), ["symbol"]
            ),
        }
    )
