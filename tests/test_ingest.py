import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from quotemill.operators.constraints import ConstraintError
from quotemill.plans.ingest import feeds
from quotemill.plans.ingest.bars import unpivot_download
from quotemill.plans.ingest.extract import resolve_company_count, stock_snapshot_extract
from quotemill.plans.ingest.universe import REJECTED_COMPANIES, load_company_list
from quotemill.schemas import (
    COMPANIES,
    PROVIDER_BARS,
    PROVIDER_QUOTES,
    RAW_PAYLOADS,
    UNIVERSE,
)
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    Stop,
    append_parquet_file,
    assert_rows_equal,
    at,
    list_active_data_files,
    stop_before_writing,
)

# The companies and payloads in this file are synthetic test data, and some are deliberately corrupted.
CSV_HEADER = ",".join(f"Column {index}" for index in range(16))
CSV_RECORDS = [
    'X,A," Ü, ""Inc."" \\",,,,,30,,,,,,,"two\nlines\\",',
    "X,B,,,,,,,,,,,,,,",
    "X,C,Small,,,,,1,,,,,,,,",
    "X,C,Large,,,,,2,,,,,,,,",
    "X,,Nameless,,,,,5,,,,,,,,",
]
PAYLOADS = [
    (
        1,
        "crypto",
        at("03-11 10:00"),
        '[{"id": "a"}, {"id": "a", "symbol": "A", "price_usd": "2.5", "rank": 1.5}]',
    ),
    (2, "crypto", at("03-12 10:00"), '[{"id": "a", "sym'),
    (3, "crypto", at("03-12 11:00"), "[]"),
    (
        4,
        "stock",
        at("03-12 12:00"),
        '[{"symbol": "S", "datetime": "2024-02-30T10:00:00Z"}]',
    ),
    (5, "stock", at("03-12 13:00"), None),
]


@pytest.fixture
def load_csv(spark, source, warehouse, tmp_path):
    append_parquet_file(source, UNIVERSE, [("B", "Old", 9.0), ("Z", "Delisted", 1.0)])

    def load(records, **options):
        path = tmp_path / "companies.csv"
        path.write_text("\n".join([CSV_HEADER, *records, ""]), encoding="utf-8")
        return load_company_list(
            spark, source, csv_path=str(path), warehouse=warehouse, **options
        )

    return load


def test_company_list_upsert_is_idempotent(spark, load_csv, warehouse):
    expected = [
        ("A", ' Ü, "Inc." \\', 30.0),
        ("B", None, None),
        ("C", "Large", 2.0),
        ("Z", "Delisted", 1.0),
    ]
    assert_rows_equal(load_csv(CSV_RECORDS), expected)
    assert_rows_equal(load_csv(CSV_RECORDS), expected)
    summaries_df = read_table(spark, warehouse, COMPANIES).select("longbusinesssummary")
    assert_rows_equal(summaries_df, [("two\nlines\\",), *[(None,)] * 4])
    rejected_df = read_table(spark, warehouse, REJECTED_COMPANIES).select(
        "shortname", "reason"
    )
    assert_rows_equal(
        rejected_df, [("Small", "repeated_symbol"), ("Nameless", "missing_symbol")]
    )


def test_load_fails_on_type_mismatch(load_csv, warehouse):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_csv(["X,A,,,,,,30,,,,,,many,,"])
    assert not list_active_data_files(warehouse)


def test_strict_load_fails_on_missing_and_duplicate_symbols(load_csv, warehouse):
    with pytest.raises(ConstraintError, match="missing_symbol: 1; repeated_symbol: 1"):
        load_csv(CSV_RECORDS, strict=True)
    assert not list_active_data_files(warehouse)


@pytest.mark.parametrize(
    ("given", "count"), [(None, 10), ("many", 10), ("2.5", 10), ("3", 3), (0, 0)]
)
def test_company_count_falls_back_to_ten(given, count):
    assert resolve_company_count(given) == count


def test_extract_writes_latest_complete_bar_as_single_json_array(
    spark, source, warehouse
):
    append_parquet_file(
        source,
        UNIVERSE,
        [
            ("A", "Ü", 30.0),
            ("B", "No cap", None),
            ("C", "No bars", 20.0),
            ("D", "Third", 10.0),
        ],
    )
    bars = [
        (symbol, at("03-13 15:50:00.5"), 1.0, 2.0, 0.5, 1.5, 7.9) for symbol in "ABD"
    ]
    append_parquet_file(
        source,
        PROVIDER_BARS,
        [*bars, ("A", at("03-13 15:55"), 1.0, 2.0, 0.5, 1.5, NAN)],
    )
    append_parquet_file(source, PROVIDER_QUOTES)

    def run_extract(n):
        stock_snapshot_extract(spark, source, n=n, warehouse=warehouse)
        (path,) = list_active_data_files(warehouse)
        return path.read_text(encoding="utf-8")

    output_json = run_extract(2)
    prices = {
        "open": 1.0,
        "high": 2.0,
        "low": 0.5,
        "close": 1.5,
        "volume": 7,
        "volume_usd": None,
        "return_24h": None,
    }
    assert json.loads(output_json) == [
        {"symbol": "A", "name": "Ü", "datetime": "2024-03-13T15:50:00+00:00", **prices}
    ]
    assert "Ü" in output_json
    assert json.loads(run_extract(0)) == []


def test_unpivot_download_preserves_ticker_case_and_punctuation(spark):
    column_names = [
        f"BRK.B:{field}"
        for field in ("Open", "High", "Low", "Close", "Adj Close", "Volume")
    ]
    row = (at("03-13 15:50"), 1.0, 2.0, 3.0, 4.0, 9.0, 5, NAN, 6.0)
    expected = [
        (row[0], "BRK.B", 1.0, 2.0, 3.0, 4.0, 5.0, True),
        (row[0], "brk.b", None, None, None, 6.0, None, False),
    ]
    wide_df = spark.createDataFrame(
        [row], ["bar_ts", *column_names, "brk.b:Open", "brk.b:Close"]
    )
    assert_rows_equal(unpivot_download(wide_df), expected)


def test_archive_appends_incrementally_without_duplicates(spark, source, warehouse):
    for payloads in (PAYLOADS[:2], PAYLOADS[2:], []):
        append_parquet_file(source, RAW_PAYLOADS, payloads)
        feeds.archive_raw_payloads(spark, source, warehouse=warehouse)
    assert_rows_equal(
        Warehouse(spark, warehouse).archive.read().drop("ingest_date"), PAYLOADS
    )
    assert Path(warehouse, "raw/source=stock/ingest_date=2024-03-12").is_dir()


def test_staging_resumes_after_failure_and_records_quarantine_reasons(
    spark, source, warehouse
):
    append_parquet_file(source, RAW_PAYLOADS, PAYLOADS)
    with stop_before_writing(feeds.LEDGER, warehouse), pytest.raises(Stop):
        feeds.stage_crypto_feed(spark, source, warehouse=warehouse)

    expected_staged = [
        (1, 2, at("03-11 10:00"), "a", "A", None, None, 2.5, None, None, None)
    ]
    assert_rows_equal(
        feeds.stage_crypto_feed(spark, source, warehouse=warehouse), expected_staged
    )
    assert_rows_equal(feeds.stage_stock_feed(spark, source, warehouse=warehouse), [])
    quarantine_df = read_table(spark, warehouse, feeds.QUARANTINE)
    expected_reasons = [
        (1, 1, "missing_symbol"),
        (2, 0, "broken"),
        (4, 1, "invalid_datetime"),
        (5, 0, "broken"),
    ]
    assert_rows_equal(
        quarantine_df.select("payload_id", "position", "reason"), expected_reasons
    )
    assert_rows_equal(
        quarantine_df.filter("payload_id <= 2").select("content"),
        [('{"id":"a"}',), (PAYLOADS[1][3],)],
    )
