"""Sources and sinks: raw reads, raw landing, versioned tables, ingest and paged reads."""

from tallyboard.sources.raw import SOURCE_TABLES, read_table, read_tables, to_raw

__all__ = ["SOURCE_TABLES", "read_table", "read_tables", "to_raw"]
