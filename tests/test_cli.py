import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from quotemill.cli import build_parser, main
from quotemill.jobs import get_all_jobs
from quotemill.schemas import ASSET_DIM
from tests.support import append_parquet_file, assert_rows_equal


def test_keyword_arguments_become_typed_options():
    command = (
        "load_intraday_snapshot tables --now 2024-05-01T12:00 --lookback 30m --strict"
    )
    options = build_parser().parse_args(command.split())
    assert (options.now, options.lookback, options.strict) == (
        datetime(2024, 5, 1, 12),
        timedelta(minutes=30),
        True,
    )
    assert options.warehouse is None


def test_now_option_defaults_to_current_time():
    options = build_parser().parse_args(["thin_old_snapshots", "tables"])
    assert abs(options.now - datetime.now(UTC)) < timedelta(minutes=1)


@pytest.mark.parametrize(
    "command",
    ["no_such_job tables", "price_history tables", "trade_bars tables --width soon"],
)
def test_rejects_invalid_command(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())


def test_result_is_printed_or_written_to_output_path(spark, source, tmp_path, capsys):
    append_parquet_file(source, ASSET_DIM, [(1, "stock", "ABC"), (2, "crypto", "XYZ")])
    main(["asset_catalog", source])
    assert "XYZ" in capsys.readouterr().out
    main(
        [
            "asset_catalog",
            source,
            "--asset-type",
            "stock",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("stock", 1, "stock", "ABC", None)]
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert set(get_all_jobs()) <= set(re.findall(r"`(\w+)`", readme))
