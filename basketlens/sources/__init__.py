"""Sources and sinks: deliveries of invoice lines in, tables and CSV exports out."""

from basketlens.sources.readers import (
    MissingColumnsError,
    normalize_headers,
    numeric_lines,
    read_table,
    read_transactions,
    require_columns,
    table_files,
    table_version,
    to_transactions,
)
from basketlens.sources.workspace import ensure_checkpoint_dir, new_output_dir, shared_dir
from basketlens.sources.writers import (
    read_csv_export,
    write_csv_folder,
    write_single_csv,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "ensure_checkpoint_dir",
    "new_output_dir",
    "normalize_headers",
    "numeric_lines",
    "read_csv_export",
    "read_table",
    "read_transactions",
    "require_columns",
    "shared_dir",
    "table_files",
    "table_version",
    "to_transactions",
    "write_csv_folder",
    "write_single_csv",
    "write_table",
]
