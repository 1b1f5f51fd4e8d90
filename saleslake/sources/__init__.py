"""Sources and sinks: named input tables, Bronze and Silver tables, the sales topic."""

from saleslake.sources.catalog import Catalog
from saleslake.sources.messages import publish, publish_stream, read_messages
from saleslake.sources.tables import Table, bronze_table, restore_day, silver_table, stream_path

__all__ = ["Catalog", "Table", "bronze_table", "publish", "publish_stream", "read_messages",
           "restore_day", "silver_table", "stream_path"]
