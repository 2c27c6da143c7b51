"""Trend, risk, liquidity and market-wide metrics, computed across all assets."""
