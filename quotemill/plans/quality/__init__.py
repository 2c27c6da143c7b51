"""Data quality reports on missing, late, inconsistent or anomalous data in staging and the warehouse."""
