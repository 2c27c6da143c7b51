from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from quotemill.functions import instants, market, numbers
from tests.support import INF, NAN, assert_rows_equal, at, create_session_with_config


@pytest.fixture(scope="module", params=["America/New_York", "Asia/Kolkata"])
def check(spark, request):
    """Return a helper that checks a single-column expression against (input, expected) cases in a non-UTC session."""
    is_ansi = request.param == "America/New_York"
    session = create_session_with_config(
        spark,
        {
            "spark.sql.session.timeZone": request.param,
            "spark.sql.ansi.enabled": is_ansi,
        },
    )

    def assert_expression(expression, data_type, cases):
        df = session.createDataFrame(
            [(n, value) for n, (value, _) in enumerate(cases)],
            f"n int, value {data_type}",
        )
        assert_rows_equal(
            df.select("n", expression("value")),
            [(n, expected) for n, (_, expected) in enumerate(cases)],
        )

    return assert_expression


def test_parse_decimal_accepts_only_decimal_strings(check):
    valid_cases = [
        ("0.5", 0.5),
        (" -2.5e1 ", -25.0),
        ("+.5", 0.5),
        ("3.", 3.0),
        ("1E+2", 100.0),
    ]
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1,204.5",
        "3.1%",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1_000",
        "1\n",
        "٣",
        ".",
    ]
    check(
        numbers.parse_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_whole_truncates_fraction_without_losing_integer_precision(check):
    cases = [
        ("2.9", 2),
        ("-2.9", -2),
        ("1e3", 1000),
        ("9007199254740993", 9007199254740993),
        ("1e30", None),
    ]
    check(numbers.parse_whole, "string", cases)


def test_parse_int32_accepts_only_32_bit_integers(check):
    check(
        numbers.parse_int32,
        "string",
        [("7", 7), ("7.0", 7), ("7.5", None), ("2147483648", None), ("x", None)],
    )


def test_is_finite_and_is_positive_reject_nan_and_infinity(check):
    check(
        numbers.is_finite,
        "double",
        [(0.0, True), (-1.0, True), (NAN, False), (-INF, False), (None, None)],
    )
    check(
        numbers.is_positive,
        "double",
        [(1e-300, True), (0.0, False), (NAN, False), (INF, False)],
    )


def test_date_and_hour_truncation_use_utc_boundaries(check):
    cases = [
        (at("03-09 23:59:59.999999"), date(2024, 3, 9)),
        (at("03-10 00:00"), date(2024, 3, 10)),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), date(1969, 12, 31)),
    ]
    check(instants.utc_date, "timestamp", cases)
    check(
        lambda ts: instants.floor_time(ts, instants.HOUR),
        "timestamp",
        [(at("03-10 07:59"), at("03-10 07:00"))],
    )


def test_iso_seconds_formats_in_utc_during_dst_gap(check):
    check(
        instants.iso_seconds,
        "timestamp",
        [(at("03-10 02:30:00.9"), "2024-03-10T02:30:00+00:00")],
    )


def test_parse_iso_instant_requires_valid_date_and_offset(check):
    valid_inputs = [
        "2024-03-10T01:30:00-05:00",
        "2024-03-10T06:30:00Z",
        "2024-03-10T12:00+05:30",
        "2024-03-10T07:30:00+0100",
    ]
    invalid_inputs = [
        "2024-02-30T06:30:00Z",
        "2024-03-10T06:30:00",
        "2024-03-10",
        "2024-03-10T25:00:00Z",
        "NaT",
        "",
        None,
    ]
    cases = [(text, at("03-10 06:30")) for text in valid_inputs] + [
        (text, None) for text in invalid_inputs
    ]
    check(instants.parse_iso_instant, "string", cases)


def test_parse_epoch_millis_preserves_microseconds(check):
    cases = [
        ("1704067200000", at("01-01 00:00")),
        ("1704067200000.2506", at("01-01 00:00:00.000251")),
        ("1e18", None),
    ]
    check(instants.parse_epoch_millis, "string", cases)


def test_default_time_range_is_168_hours_across_dst_transition(check):
    def default_start(now):
        return instants.default_time_range(
            instants.timestamp_literal(None), instants.timestamp_literal(None), now
        )[0]

    check(
        default_start,
        "timestamp",
        [(at("03-13 18:00"), at("03-13 18:00") - timedelta(hours=168))],
    )


def test_unit_volume_is_null_for_zero_or_null_price(check):
    check(
        lambda price: market.unit_volume(lit(1000.0), price),
        "double",
        [(50.0, 20.0), (0.0, None), (None, None)],
    )


def test_mirrored_return_negates_non_crypto_returns(check):
    cases = [("crypto", 0.2), ("stock", -0.2), (None, -0.2)]
    check(
        lambda asset_type: market.mirrored_return(asset_type, lit(0.2)), "string", cases
    )


def test_parse_symbol_list_normalizes_and_deduplicates(check):
    cases = [
        (" btc, ,Eth,btc", ["BTC", "ETH"]),
        ("\tbrk.b\u00a0,ðx\u3000", ["BRK.B", "ÐX"]),
        (" , ", []),
        (None, None),
    ]
    check(market.parse_symbol_list, "string", cases)
