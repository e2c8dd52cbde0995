"""Reading raw files and layer tables, writing layer tables and catalog tables."""

from starlayer.sources.files import UnknownHeader, csv_scan, csv_scan_by_name, csv_scan_tagged
from starlayer.sources.tables import (
    SchemaMismatch,
    TableStore,
    catalog_table_schema,
    overwrite_keep_schema,
    overwrite_replace_schema,
    save_catalog_table,
    table_scan,
)

__all__ = [
    "SchemaMismatch",
    "TableStore",
    "UnknownHeader",
    "catalog_table_schema",
    "csv_scan",
    "csv_scan_by_name",
    "csv_scan_tagged",
    "overwrite_keep_schema",
    "overwrite_replace_schema",
    "save_catalog_table",
    "table_scan",
]
