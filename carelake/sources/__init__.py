"""Table sources and sinks."""

from carelake.sources.tables import Tables, read_table, once

__all__ = ["Tables", "read_table", "once"]
