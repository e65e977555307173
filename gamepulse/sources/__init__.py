"""Sources: stored tables, lookup changelogs and the message table."""

from gamepulse.sources.lookup import lookup_snapshot, lookup_tables
from gamepulse.sources.messages import bounded_topic, read_stream_table, stream_messages
from gamepulse.sources.tables import read_table, read_typed, table_path

__all__ = [
    "bounded_topic",
    "lookup_snapshot",
    "lookup_tables",
    "read_stream_table",
    "read_table",
    "read_typed",
    "stream_messages",
    "table_path",
]
