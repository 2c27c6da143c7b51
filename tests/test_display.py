"""Tests for dashboard output built from the cache. All payloads are synthetic, and some are deliberately malformed."""

import json
from pathlib import Path
from quotemill.plans.serving.display import dashboard_as_displayed
from quotemill.schemas import CACHE_WRITES
from tests.support import append_parquet_file, at, collect_sorted_rows

NOON = at("03-13 12:00")


def build_movers_payload(*movers):
    return json.dumps(
        [
            dict(zip(("asset_type", "symbol", "return_1d", "volume_usd"), values))
            for values in movers
        ]
    )


def append_cache_writes(source, *writes):
    append_parquet_file(
        source,
        CACHE_WRITES,
        [(n, NOON, f"asset:{key}", payload) for n, (key, payload) in enumerate(writes)],
    )


def parse_panel_rows(cells_df):
    """Return the ordered rows of each (write_id, panel), each as a dict of column header to cell value."""
    panels = {}
    for write_id, panel, line, header, _, label, value in collect_sorted_rows(cells_df):
        panels.setdefault((write_id, panel), {}).setdefault(line, {})[header] = (
            value if label is None else label
        )
    return {
        key: [rows[index + 1] for index in range(len(rows))]
        for key, rows in panels.items()
    }


def test_panels_have_expected_headers_and_row_order(spark, source, warehouse):
    crypto_payload = build_movers_payload(
        ("crypto", "a.b", -0.1, 5),
        ("crypto", "A.B", "2e-1"),
        ("crypto", "a.b", None, 2),
        (),
    )
    movers_with_type = [
        ("stock", "S", 0.1),
        ("fund", "F", 0),
        ("crypto", "C", 0.1),
        ("stock", "T", 0.3),
    ]
    combined_payload = build_movers_payload(*movers_with_type, (None, "N", 0.1))
    ignored_writes = [
        ("top_movers:stock", "[]"),
        ("top_movers:stock", "[{"),
        ("top_movers:ALL", combined_payload),
    ]
    append_cache_writes(
        source,
        ("top_movers:crypto", crypto_payload),
        ("top_movers:all", combined_payload),
        *ignored_writes,
    )

    def to_records(headers, *rows):
        return [dict(zip(headers, row)) for row in rows]

    liquidity_rows = [
        ("a.b", -0.1, 5),
        ("A.B", 0.2, None),
        ("a.b", None, 2),
        (None, None, None),
    ]
    assert parse_panel_rows(
        dashboard_as_displayed(spark, source, warehouse=warehouse)
    ) == {
        (0, "board"): to_records(
            ("Coin", "Return (24h)"),
            ("A.B", 0.2),
            ("a.b", -0.1),
            ("a.b", None),
            (None, None),
        ),
        (0, "liquidity"): to_records(
            ("Symbol", "Return(24h)", "Volume"), *liquidity_rows
        ),
        (0, "weights"): [{"a.b": 7, "A.B": None}],
        (1, "board"): to_records(
            ("Symbol", "Return (24h)"),
            ("T", 0.3),
            ("C", 0.1),
            ("S", 0.1),
            ("N", 0.1),
            ("F", 0),
        ),
        (1, "breakdown"): to_records(
            ("Type", "Count"), ("stock", 2), ("fund", 1), ("crypto", 1)
        ),
        (1, "bias"): [{"stock": 2, "crypto": 1}],
    }
    assert len(list(Path(warehouse).glob("display_*"))) == 9
    board_df = spark.read.parquet(f"{warehouse}/display_board_crypto.parquet")
    assert board_df.columns == ["write_id", "line", "Coin", "Return (24h)"]
    weights_df = spark.read.parquet(f"{warehouse}/display_weights_crypto.parquet")
    assert weights_df.collect() == [(0, 1, {"a.b": 7, "A.B": None})]
