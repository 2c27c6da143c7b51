"""Ingestion of external data into staging: the company list, provider downloads, trades and feed payloads."""
