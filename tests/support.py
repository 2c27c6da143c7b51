"""Test helpers for building small tables and comparing results with expected rows or DuckDB output."""

import inspect
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill import schemas
from quotemill.jobs import Job
from quotemill.schemas import TableSpec
from quotemill.sources.folders import Folder
from quotemill.statements import get_job_statement

NAN = math.nan
INF = math.inf
SOURCE_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, TableSpec)
]


def at(text: str) -> datetime:
    """Parse a string such as ``03-13 17:55`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def create_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def append_parquet_file(
    source: str, spec: TableSpec, rows: Iterable[Mapping | tuple] = ()
) -> None:
    """Append one Parquet file to a table in ``source``."""
    table_dir = Path(source, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec, rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
        write_statistics=False,
    )


def read_stored_rows(source: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(
        Path(source, f"{spec.name}.parquet"), columns=spec.column_names
    ).to_pylist()


def collect_sorted_rows(
    result: DataFrame | pa.Table, *column_names: str
) -> list[tuple]:
    """Collect a result as deterministically sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = table.select(column_names).columns if column_names else table.columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and doubles are compared to nine significant digits."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} among {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected)


def query(source: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``source``. Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in SOURCE_TABLES:
            path = Path(source, f"{spec.name}.parquet")
            table = (
                pq.read_table(path, columns=spec.column_names)
                if path.exists()
                else create_arrow_table(spec, [])
            )
            connection.from_arrow(table).create(spec.name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, job: Job, source: str) -> None:
    """Assert that a job's result matches the output of its reference SQL statement in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query(source, get_job_statement(job))
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def requires_extra_arguments(job: Job) -> bool:
    """Return True if the job has required parameters besides the session and the source."""
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return any(param.default is param.empty for param in extra_params)


def create_session_with_config(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def shuffled_bytes(rows: DataFrame) -> int:
    """Return the bytes shuffled by a query since its last checkpoint. The query must already have run."""

    def sum_exchange_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_exchange_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_exchange_bytes(rows._jdf.queryExecution().executedPlan())


def list_active_data_files(directory: str | Path) -> set[Path]:
    """Return the active data files, excluding those that a rewrite has moved to ``_retired``."""
    return {
        path for path in Path(directory).rglob("part-*") if "_retired" not in path.parts
    }


class Stop(Exception):
    """Injected failure that simulates a killed job."""


# The (warehouse, table name) pairs for which a write raises ``Stop``.
INJECTED_FAILURES: set[tuple[str, str]] = set()


@contextmanager
def stop_before_writing(spec: TableSpec, warehouse: str) -> Iterator[None]:
    """Inject a ``Stop`` failure before any write to the given table in ``warehouse``."""
    INJECTED_FAILURES.add((warehouse, spec.name))
    try:
        yield
    finally:
        INJECTED_FAILURES.remove((warehouse, spec.name))


@contextmanager
def stop_before_moving_to(part_of_path: str) -> Iterator[None]:
    """Inject a ``Stop`` failure before any rename whose target path contains ``part_of_path``."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, target: Folder) -> None:
        if part_of_path in target.path:
            raise Stop
        original_rename(folder, target)

    with patch.object(Folder, "rename", rename_or_fail):
        yield


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-valued columns first so that floating-point error cannot change the row order."""
    exact_keys = (
        "" if isinstance(value, float | list | dict) else _to_normalized_string(value)
        for value in row
    )
    float_keys = (
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    )
    return *exact_keys, *float_keys


def _to_normalized_string(value: object) -> str:
    return str(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.items()), list(right.items()))
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
