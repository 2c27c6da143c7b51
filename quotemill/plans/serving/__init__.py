"""Serving layer for charts and dashboards: catalogs, price series, comparisons, snapshots and movers."""
