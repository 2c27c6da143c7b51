"""Small, deliberately corrupted source tables. All rows are synthetic test data.

Values are sampled from short lists so that ties, duplicate keys and boundary timestamps are common.
"""

import json
import random
from datetime import timedelta

from quotemill import schemas
from tests.support import INF, NAN, append_parquet_file, at

SYMBOLS = [
    "A",
    "a",
    "A ",
    "B",
    "BRK.B",
    "C-D",
    "Ðx",
    "ÐX",
    "币",
    "🚀",
    "Ｚ",
    "E",
    "F",
    "G",
    "H",
    "I",
]
NAMES = [None, "Old", "old", "New", " New ", 'Q "x", \\', "Ünï 🚀", "Ｚ"]
PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -2.5,
    1e-9,
    1.0,
    2.0,
    2.0,
    4.0,
    5.0,
    10.0,
    10.0,
    25.0,
    64.0,
]
RETURNS = [None, NAN, INF, 0.0, 0.0, 0.125, 0.125, -0.125, -0.125, 0.05, -0.5, 0.015625]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "n/a",
    "1,204.5",
    "3.1%",
    "NaN",
    "Infinity",
    "1.5d",
    "0x10",
    "1_0",
]
NUMBER_STRINGS = [*INVALID_NUMBER_STRINGS, " 7 ", "-2.5e1", ".5", "3."]
JSON_NUMBERS = [
    *NUMBER_STRINGS,
    True,
    [1],
    {"a": 1},
    0,
    3,
    -3,
    2.75,
    -2.75,
    4.0,
    1e-7,
    2**31,
    "12",
]
JSON_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T10:00:00+00:00",
    "2024-03-10T06:30:00",
    "2024-03-10",
    "1710052200000",
    1710052200000,
    1710052200000.25,
    "2024-03-10T01:30:00-05:00",
    "2024-03-10T06:30:00Z",
    "2024-03-10T23:59:59.999999+00:00",
    "2024-03-11T05:30:00+05:30",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "{}",
    "[",
    "[{}",
    "[{}] x",
    "[{}][{}]",
    "[{},1]",
    "[null]",
    "[[]]",
    "<p>",
]
CACHE_KEYS = [
    "asset:latest_batch:crypto",
    "asset:latest_batch:stock",
    "asset:top_movers:crypto",
    "asset:top_movers:all",
    "asset:top_movers:all:old",
    "ASSET:TOP_MOVERS:STOCK",
]
TIME_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    *(timedelta(minutes=m) for m in (0, 0, 0, 5, 10, 21)),
]
ANCHOR_TIMES = [
    "02-12 00:00",
    "03-06 18:00",
    "03-09 23:55",
    "03-10 02:30",
    "03-10 07:00",
    "03-12 18:00",
    "03-13 17:50",
]


def write_edge_case_tables(source: str, seed: int) -> None:
    """Write all twelve source tables. The data is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(choice(ANCHOR_TIMES)) + choice(TIME_OFFSETS)

    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def maybe_corrupt(value, edge_cases):
        return value if rng.random() < 0.85 else choice(edge_cases)

    def random_json_body():
        if rng.random() < 0.3:
            return choice(MALFORMED_PAYLOADS)
        return json.dumps(
            [random_json_record() for _ in range(rng.randrange(6))],
            ensure_ascii=choice([True, False]),
        )

    def random_json_record():
        field_names = {
            *schemas.TICKER_RECORD.names,
            *schemas.BAR_RECORD.names,
            *schemas.MOVER_RECORD.names,
            "extra",
        }
        fields = {name: choice(JSON_NUMBERS) for name in sorted(field_names)} | {
            "id": maybe_null(choice("xyz")),
            "symbol": maybe_null(choice(SYMBOLS[:5])),
            "name": choice(NAMES),
            "datetime": choice(JSON_TIMESTAMPS),
            "asset_type": choice(["crypto", "crypto", "stock", "stock", "Stock", None]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    def write_table(spec, num_rows, make_row, add_duplicates=False):
        rows = [make_row(index) for index in range(num_rows)]
        rows += rng.sample(rows, num_rows // 5) if add_duplicates else []
        append_parquet_file(source, spec, rng.sample(rows, len(rows)))

    natural_keys = rng.sample(
        [
            (asset_type, symbol)
            for asset_type in ("crypto", "stock")
            for symbol in SYMBOLS
        ],
        27,
    )
    asset_ids = rng.sample(range(1, 1000), len(natural_keys))
    write_table(
        schemas.ASSET_DIM,
        len(natural_keys),
        lambda n: (asset_ids[n], *natural_keys[n], choice(NAMES)),
    )

    market_returns = [rng.gauss(0, 0.03) for _ in range(73)]
    facts = {}
    for asset_id in asset_ids[2:]:
        is_pegged, noise, coverage = (
            rng.random() < 0.15,
            choice([0.01, 0.015, 0.05]),
            choice([0.2, 0.7, 0.95, 1.0]),
        )
        for day in (
            day
            for day in range(choice([0, 0, 25]), choice([50, 73, 73]))
            if rng.random() < coverage
        ):
            daily_return = (
                0.01
                if is_pegged
                else maybe_corrupt(
                    market_returns[day] + rng.gauss(0, noise), RETURNS[:5]
                )
            )
            snapshot_ts = at("01-01 00:00") + timedelta(
                days=day, hours=choice([0, 6, 18])
            )
            facts[asset_id, snapshot_ts] = (
                1.0 if is_pegged else choice(PRICES),
                choice(PRICES),
                choice(PRICES),
                daily_return,
            )
        for _ in range(0 if is_pegged else choice([0, 12, 30])):
            facts[asset_id, random_timestamp()] = (
                choice(PRICES),
                choice(PRICES),
                choice(PRICES),
                choice(RETURNS),
            )
    snapshots = [(*key, *measures) for key, measures in facts.items()]
    write_table(schemas.PRICE_FACT, len(snapshots), snapshots.__getitem__)

    def make_company(_):
        return {
            "symbol": maybe_null(choice(SYMBOLS)),
            "shortname": choice([*NAMES, ""]),
            "sector": choice([None, "All", "Energy", "Unknown"]),
            "industry": choice([None, "All", "Water"]),
            "marketcap": choice(PRICES),
            "longbusinesssummary": choice([None, 'a,"b"\nc\r\nd\\', " e "]),
        }

    def make_ticker(_):
        percent_change = choice([None, NAN, INF, 0.0, 9.99, 10.0, 12.5, -10.0, -25.0])
        measures = [choice(PRICES) for _ in range(3)]
        return (
            maybe_null(random_timestamp()),
            choice(SYMBOLS[:8]),
            choice(SYMBOLS),
            choice(NAMES),
            maybe_null(1),
            *measures,
            percent_change,
        )

    def make_staged_bar(_):
        measures = [
            *(choice(PRICES) for _ in range(4)),
            choice([None, 0, 2, 10]),
            choice(PRICES),
            choice(RETURNS),
        ]
        return (
            maybe_null(random_timestamp()),
            choice(SYMBOLS),
            choice(NAMES),
            random_timestamp(),
            *measures,
        )

    def make_request(request_id):
        padding = ["", " ", "\t", "\u00a0", "\u3000"]
        padded_symbols = (
            choice(padding) + choice([*SYMBOLS, "", "zz"])
            for _ in range(rng.randrange(5))
        )
        route = choice(["prices", "prices", "comparison", "other"])
        asset_type = maybe_corrupt(choice(["crypto", "stock"]), [None, "x"])
        symbol_params = maybe_null(choice(SYMBOLS)), maybe_null(
            " ,".join(padded_symbols)
        )
        return (
            request_id,
            random_timestamp(),
            route,
            asset_type,
            *symbol_params,
            choice([None, random_timestamp()]),
            choice([None, random_timestamp()]),
        )

    def make_provider_bar(_):
        return (
            choice(SYMBOLS[2:]),
            random_timestamp(),
            *(maybe_corrupt(choice(PRICES[4:]), PRICES) for _ in range(5)),
        )

    def make_quote(quote_id):
        return (
            quote_id,
            choice(SYMBOLS[:-3]),
            random_timestamp(),
            *(
                maybe_corrupt(choice(NUMBER_STRINGS[-4:]), INVALID_NUMBER_STRINGS)
                for _ in range(3)
            ),
        )

    def make_trade(trade_id):
        return (
            trade_id,
            choice(SYMBOLS[:4]),
            random_timestamp(),
            choice(PRICES),
            choice([None, -1, 0, 1, 3, 100]),
        )

    def make_payload(payload_id):
        return (
            payload_id,
            maybe_corrupt(choice(["crypto", "stock"]), ["Stock", "a/b", "", "7"]),
            random_timestamp(),
            random_json_body(),
        )

    write_table(schemas.COMPANIES, 40, make_company, add_duplicates=True)
    write_table(
        schemas.UNIVERSE,
        len(SYMBOLS) - 1,
        lambda n: (SYMBOLS[n], choice(NAMES), choice(PRICES)),
    )
    write_table(schemas.CRYPTO_TICKERS, 600, make_ticker, add_duplicates=True)
    write_table(schemas.STOCK_OHLCV, 600, make_staged_bar, add_duplicates=True)
    write_table(schemas.PROVIDER_BARS, 600, make_provider_bar, add_duplicates=True)
    write_table(schemas.PROVIDER_QUOTES, 300, make_quote)
    write_table(schemas.TRADE_PRINTS, 400, make_trade, add_duplicates=True)
    write_table(schemas.RAW_PAYLOADS, 200, make_payload)
    write_table(
        schemas.CACHE_WRITES,
        200,
        lambda n: (n, random_timestamp(), choice(CACHE_KEYS), random_json_body()),
    )
    write_table(schemas.API_REQUESTS, 300, make_request)
