"""Sinks: topic folders, report stores and idempotent per-batch publishing."""

from gamepulse.sinks.store import (
    path_exists,
    publish_once,
    read_store,
    write_by_day,
    write_topic,
)

__all__ = ["path_exists", "publish_once", "read_store", "write_by_day", "write_topic"]
