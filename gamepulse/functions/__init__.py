"""Column-level functions: built-in Spark expressions, no Python UDFs."""

from gamepulse.functions.strings import capitalize_first
from gamepulse.functions.time import day_start, event_date, event_timestamp, minute_start, window_start

__all__ = [
    "capitalize_first",
    "day_start",
    "event_date",
    "event_timestamp",
    "minute_start",
    "window_start",
]
