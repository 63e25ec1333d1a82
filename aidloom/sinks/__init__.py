"""Sinks for output tables: the table store, the SQL catalog and the export formats."""
