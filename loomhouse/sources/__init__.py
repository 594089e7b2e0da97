"""Scans of the sources and the warehouse, file import, and versioned writes."""

from loomhouse.sources.tables import (
    Tables,
    import_files,
    read_normalized_source,
    read_split_source,
    read_table,
    read_wide_source,
)
from loomhouse.sources.store import WarehouseStore

__all__ = [
    "Tables",
    "WarehouseStore",
    "import_files",
    "read_normalized_source",
    "read_split_source",
    "read_table",
    "read_wide_source",
]
