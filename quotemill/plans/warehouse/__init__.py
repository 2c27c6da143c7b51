"""Jobs that load staging data into the asset and price star schema and maintain the warehouse tables."""
