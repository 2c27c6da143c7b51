"""Helpers for building small test corpora."""

import hashlib
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "?!…",
    "\x00nul\x00",
    "İSTANBUL Straße ÉCOLE K",
    "😀 漢字 é  ",
    "a" * 200_000,
    "1" * 200_000,
    "the same " * 30_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ID, text and optional language, with dummy ``extra_columns`` to test name collisions."""
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows)).withColumns(
        {name: lit("clash") for name in extra_columns}
    )


def write(source: str, name: str, schema: pa.Schema, rows: Iterable[tuple]) -> None:
    """Write a table as three Parquet files, so that it is read by multiple tasks."""
    folder = Path(source, f"{name}.parquet")
    rows = list(rows)
    folder.mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            table(schema, rows[part::3]),
            folder / f"part-{part}.parquet",
            write_statistics=False,
        )


def read(source: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(source, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def build_rows_with_edge_cases(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then append three variants of the first row.

    The variants are an exact duplicate, the same ID with different text, and the same text with a null ID.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, "another text under the first id"), (None, rows[0][1])]


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
