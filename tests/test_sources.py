import json
from dataclasses import replace
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from quotemill.schemas import (
    ASSET_DIM,
    DOUBLE,
    TIMESTAMP,
    LONG,
    PRICE_FACT,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.session import get_shared_folder
from quotemill.sources.folders import Folder
from quotemill.sources.inputs import read_table
from quotemill.sources.jdbc import read_jdbc_table
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    Stop,
    append_parquet_file,
    assert_rows_equal,
    at,
    list_active_data_files,
    create_dataframe,
    collect_sorted_rows,
    stop_before_moving_to,
)

READINGS_SPEC = TableSpec(
    "readings",
    columns(id=LONG, time=TIMESTAMP, value=DOUBLE),
    keys=("id", "time"),
    dated_by="time",
)
MONDAY = (1, at("03-11 10:00"), 1.0)
TUESDAY = (2, at("03-12 10:00"), 2.0)


@pytest.fixture(params=["time", None], ids=["by day", "one folder"])
def table(spark, warehouse, request):
    table = Table(
        Folder(spark, warehouse), replace(READINGS_SPEC, dated_by=request.param)
    )
    table.replace(create_dataframe(spark, READINGS_SPEC, [MONDAY, TUESDAY]))
    return table


def test_upsert_overwrites_existing_value_with_null(spark, table):
    changes = [(2, at("03-12 10:00"), None), (3, at("03-13 10:00"), 3.0)]
    table.upsert(create_dataframe(spark, READINGS_SPEC, changes))
    assert_rows_equal(table.read(), [MONDAY, *changes])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = Table(
        Folder(spark, warehouse),
        READINGS_SPEC,
        seed=create_dataframe(spark, READINGS_SPEC, [MONDAY, TUESDAY]),
    )
    table.create()
    files_before = list_active_data_files(warehouse)
    table.upsert(create_dataframe(spark, READINGS_SPEC, [(3, at("03-12 11:00"), 3.0)]))
    assert {
        path.parent.name for path in files_before & list_active_data_files(warehouse)
    } == {"utc_date=2024-03-11"}
    assert len(list_active_data_files(warehouse)) == 2


def test_rewrite_can_empty_partition_or_table(table):
    table.rewrite(lambda df: df.filter("id = 1"))
    assert_rows_equal(table.read(), [MONDAY])
    table.rewrite(lambda df: df.filter("id = 0"))
    assert_rows_equal(table.read(), [])


def test_upsert_keeps_and_updates_rows_with_null_timestamp(spark, warehouse):
    table = Table(Folder(spark, warehouse), replace(READINGS_SPEC, keys=("id",)))
    table.upsert(
        create_dataframe(spark, READINGS_SPEC, [(7, None, 1.0), (8, None, 1.0)])
    )
    table.upsert(create_dataframe(spark, READINGS_SPEC, [(7, None, 2.0), MONDAY]))
    assert_rows_equal(table.read(), [(7, None, 2.0), (8, None, 1.0), MONDAY])


def test_failed_audit_leaves_table_unchanged(spark, table, warehouse):
    def fail_audit(_df):
        raise Stop

    files_before = list_active_data_files(warehouse)
    with pytest.raises(Stop):
        replace(table, audit=fail_audit).upsert(
            create_dataframe(spark, READINGS_SPEC, [(1, at("03-11 10:00"), 9.0)])
        )
    assert list_active_data_files(warehouse) == files_before


@pytest.mark.parametrize("step", ["readings.parquet/", "_retired/", "/published"])
def test_interrupted_publish_loses_no_rows(spark, table, step):
    added_row = (3, at("03-12 11:00"), 3.0)
    later_row = (4, at("03-13 11:00"), 4.0)
    with stop_before_moving_to(step), pytest.raises(Stop):
        table.upsert(create_dataframe(spark, READINGS_SPEC, [added_row]))
    assert_rows_equal(table.read(), [MONDAY, TUESDAY, added_row])
    assert {MONDAY, TUESDAY} <= set(
        collect_sorted_rows(spark.read.parquet(table.folder.path).drop("utc_date"))
    )

    table.upsert(create_dataframe(spark, READINGS_SPEC, [later_row]))
    assert_rows_equal(
        spark.read.parquet(table.folder.path).drop("utc_date"),
        [MONDAY, TUESDAY, added_row, later_row],
    )


def test_merge_writes_only_new_rows_and_files_with_changed_rows(spark, warehouse):
    written_counts = []
    table = Table(
        Folder(spark, warehouse),
        READINGS_SPEC,
        audit=lambda df: written_counts.append(df.count()),
    )
    nan_row = (3, at("03-12 11:00"), NAN)
    null_row = (4, at("03-12 12:00"), None)
    table.merge(create_dataframe(spark, READINGS_SPEC, [MONDAY, TUESDAY]))
    initial_files = list_active_data_files(warehouse)
    initial_versions = table.versions()
    for rows in (
        [TUESDAY, nan_row],
        [nan_row, null_row],
        [nan_row, null_row],
        [(*nan_row[:2], None)],
        [],
    ):
        table.merge(create_dataframe(spark, READINGS_SPEC, rows))
    assert written_counts == [2, 1, 1, 1] and initial_files < list_active_data_files(
        warehouse
    )
    assert [
        day.day
        for day, version in table.versions().items()
        if version != initial_versions[day]
    ] == [12]
    assert_rows_equal(table.read(), [MONDAY, TUESDAY, (*nan_row[:2], None), null_row])


def test_first_merge_replaces_matching_seed_duplicates_and_never_matches_null_keys(
    spark, tmp_path
):
    null_key_rows = [(None, MONDAY[1], 3.0), (1, None, 4.0)]
    seed = [MONDAY, MONDAY, TUESDAY, TUESDAY, *null_key_rows]
    updated_row = (*TUESDAY[:2], None)
    for rows, expected in (
        ([], seed),
        (
            [updated_row, *null_key_rows],
            [MONDAY, MONDAY, updated_row, *null_key_rows, *null_key_rows],
        ),
    ):
        table = Table(
            Folder(spark, str(tmp_path / str(len(rows)))),
            READINGS_SPEC,
            seed=create_dataframe(spark, READINGS_SPEC, seed),
        )
        table.merge(create_dataframe(spark, READINGS_SPEC, rows))
        assert_rows_equal(table.read(), expected)


def test_append_new_skips_existing_rows(spark, warehouse):
    table = Table(Folder(spark, warehouse), READINGS_SPEC)
    for rows in ([MONDAY], [MONDAY, TUESDAY], [TUESDAY], []):
        table.append_new(create_dataframe(spark, READINGS_SPEC, rows))
    assert_rows_equal(table.read(), [MONDAY, TUESDAY])


def test_upsert_rejects_partitioned_table_with_unpartitioned_files(spark, source):
    append_parquet_file(source, READINGS_SPEC, [MONDAY])
    with pytest.raises(ValueError, match="not laid out by day"):
        Table(Folder(spark, source), READINGS_SPEC).upsert(
            create_dataframe(spark, READINGS_SPEC, [TUESDAY])
        )


def test_read_table_raises_on_missing_input(spark, source):
    with pytest.raises(FileNotFoundError, match="asset_dim"):
        read_table(spark, source, ASSET_DIM)


def test_publish_records_overwrites_only_given_key_and_round_trips_values(
    spark, warehouse
):
    store = Warehouse(spark, warehouse).snapshots
    spec = READINGS_SPEC.extended(columns(name=TEXT))
    rows = [
        (1, at("03-11 10:00:00.000001"), NAN, " Ü\n🚀 "),
        (None, None, 0.1 + 0.2, None),
    ]
    store.publish_records(
        {
            "a:1": create_dataframe(spark, spec, rows),
            "a:2": create_dataframe(spark, spec, rows),
        }
    )
    store.publish_records({"a:2": create_dataframe(spark, spec, [])})
    assert_rows_equal(
        store.read(["a:1", "a:2"], spec.schema), [(*row, "a:1") for row in rows]
    )


def test_publish_lists_writes_one_ordered_array_per_key(spark, warehouse):
    rows = [("full", 2, None), ("full", 1, "Ü")]
    entries_df = spark.createDataFrame(
        rows, "cache_key string, position int, name string"
    )
    Warehouse(spark, warehouse).snapshots.publish_lists(["full", "empty"], entries_df)
    published = {
        path.parent.name: json.loads(path.read_text())
        for path in list_active_data_files(warehouse)
    }
    expected_entries = [{"position": 1, "name": "Ü"}, {"position": 2, "name": None}]
    assert published == {"cache_key=full": expected_entries, "cache_key=empty": []}


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_jdbc_read_partitions_by_timestamp_and_casts_to_schema(spark, monkeypatch):
    # No database is available in tests, so the reader is mocked to return synthetic rows.
    row = (1, at("03-11 10:00"), *[Decimal("1.5")] * 4)
    mock_results = [
        spark.createDataFrame(
            [(at("01-01 00:00"), at("03-13 18:00"))], ["low", "high"]
        ),
        spark.createDataFrame([row], PRICE_FACT.column_names),
    ]
    captured_options = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda _reader: mock_results.pop(0))

    fact_df = read_jdbc_table(
        spark, "jdbc:example:prices", "dwh.prices", PRICE_FACT, connections=4
    )
    assert fact_df.schema == PRICE_FACT.schema
    partition_options = {
        "partitionColumn": "snapshot_ts",
        "lowerBound": "2024-01-01 00:00:00",
        "numPartitions": 4,
    }
    assert partition_options.items() <= captured_options[-1].items()
