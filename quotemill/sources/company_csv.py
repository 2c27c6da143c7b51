"""Reader for the company list CSV, which has a header row and sixteen columns mapped by position."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import COMPANIES

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder. Empty strings become null; a type mismatch fails the read.

    Multiline values make files unsplittable, so each is read by one task. Split large inputs into multiple files.
    """
    reader = spark.read.schema(COMPANIES.schema).options(**CSV_DIALECT)
    return reader.csv(
        str(path),
        multiLine=True,
        mode="FAILFAST",
        positiveInf="Infinity",
        negativeInf="-Infinity",
    )
