"""Sources and sinks: extract readers, strict CSV ingest and the layered warehouse."""
from refinery.sources.extracts import RawTables, read_extract, read_extracts
from refinery.sources.warehouse import Warehouse, work_root

__all__ = [
    "RawTables",
    "Warehouse",
    "read_extract",
    "read_extracts",
    "work_root",
]
