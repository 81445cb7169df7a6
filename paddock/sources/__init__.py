"""Sources and sinks: packet logs, historical CSV files and lake tables."""
from paddock.sources.packets import LOG_SCHEMA, read_packets, write_packets_json

__all__ = [
    "LOG_SCHEMA",
    "read_packets",
    "write_packets_json",
]
