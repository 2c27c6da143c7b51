"""Market data calculations and normalization of user-entered ticker symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    regexp_replace,
    split,
    transform,
    try_divide,
    upper,
    when,
)

from quotemill.functions import ColumnLike, as_column
from quotemill.functions.numbers import parse_decimal
from quotemill.settings import CRYPTO

# Spark's trim does not strip tabs or non-breaking spaces.
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def unit_volume(volume_usd: ColumnLike, price: ColumnLike) -> Column:
    """Convert dollar volume to units traded; null if the price is null or zero."""
    return try_divide(volume_usd, price)


def dollar_volume(price_text: ColumnLike, volume_text: ColumnLike) -> Column:
    """Multiply a quote's price by its share volume; null unless both are valid decimal strings."""
    return parse_decimal(price_text) * parse_decimal(volume_text)


def percent_to_fraction(percent: ColumnLike) -> Column:
    """Convert a percentage to a fraction, e.g. 2.5 to 0.025."""
    return as_column(percent) / 100.0


def rebase_100(price: ColumnLike, base: ColumnLike) -> Column:
    """Rebase a price to an index where ``base`` equals 100."""
    return try_divide(price, base) * 100.0


def mirrored_return(asset_type: ColumnLike, asset_return: ColumnLike) -> Column:
    """Negate non-crypto returns so that asset classes can be plotted back to back."""
    asset_return = as_column(asset_return)
    return when(as_column(asset_type) == CRYPTO, asset_return).otherwise(-asset_return)


def normalize_symbols(symbols: Column) -> Column:
    """Trim, uppercase and deduplicate an array of symbols, dropping blanks and nulls."""
    normalized = transform(
        symbols, lambda symbol: upper(regexp_replace(symbol, _OUTER_WHITE_SPACE, ""))
    )
    return array_distinct(F.filter(normalized, lambda symbol: symbol != ""))


def parse_symbol_list(text: ColumnLike) -> Column:
    """Parse a comma-separated list such as ``" btc, ,Eth"`` into an array of normalized symbols."""
    return normalize_symbols(split(text, ","))
