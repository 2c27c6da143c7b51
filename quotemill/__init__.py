"""Crypto and stock market data on Spark: feed ingestion, a price warehouse, and analytics."""
