"""Table sources, text and Parquet sinks, and saved-forest formats."""

from ordinal_forest.sources.tables import new_output_path, read_table, shared_dir

__all__ = ["new_output_path", "read_table", "shared_dir"]
