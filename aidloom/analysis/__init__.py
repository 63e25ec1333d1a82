"""Reports on the output tables: spending, data quality, funding networks and models."""
