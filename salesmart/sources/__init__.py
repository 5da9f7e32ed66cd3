"""Sources and sinks: raw tables, seeds and the versioned table store."""

from salesmart.sources.raw import SchemaMismatch, Sources, conform, raw_row_counts, read_source
from salesmart.sources.schemas import GEOLOCATION_SCHEMA, RAW_SCHEMAS
from salesmart.sources.seed import load_geolocation_seed, load_seed
from salesmart.sources.store import TableStore, default_store_root, shared_dir

__all__ = [
    "GEOLOCATION_SCHEMA",
    "RAW_SCHEMAS",
    "SchemaMismatch",
    "Sources",
    "TableStore",
    "conform",
    "default_store_root",
    "load_geolocation_seed",
    "load_seed",
    "raw_row_counts",
    "read_source",
    "shared_dir",
]
