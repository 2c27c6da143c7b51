"""Asset classes and defaults shared across jobs."""

from datetime import UTC, datetime, timedelta

CRYPTO = "crypto"
STOCK = "stock"
ASSET_TYPES = (CRYPTO, STOCK)

# A scope selects one asset class or both.
ALL = "all"
SCOPES = (*ASSET_TYPES, ALL)

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own timestamp.
DEFAULT_NOW = datetime(2024, 3, 13, 18, tzinfo=UTC)

# Lookback window for chart requests with no start time.
DEFAULT_RANGE = timedelta(days=7)

BAR_WIDTH = timedelta(minutes=5)


def require_asset_type(asset_type: str) -> str:
    """Return ``asset_type`` if it is in ``ASSET_TYPES``, and raise ``ValueError`` otherwise."""
    return _require_one_of(asset_type, ASSET_TYPES, "asset type")


def require_scope(scope: str) -> str:
    """Return ``scope`` if it is in ``SCOPES``, and raise ``ValueError`` otherwise."""
    return _require_one_of(scope, SCOPES, "scope")


def _require_one_of(value: str, allowed: tuple[str, ...], label: str) -> str:
    if value not in allowed:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of {', '.join(allowed)}"
        )
    return value
