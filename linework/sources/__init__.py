"""Readers and writers: text directories, Parquet line tables and versioned cell tables."""

from linework.sources.cells import (
    read_cell_table,
    replace_table,
    put_cells,
    scan_cells,
    snapshot,
    to_cells,
)
from linework.sources.lines import (
    load_lines,
    read_documents,
    read_line_table,
    read_lines,
    read_numbered_text,
    table_path,
)
from linework.sources.text_out import (
    check_no_overlap,
    replace_output,
    write_kv_text,
    write_lines,
    write_single_sorted_file,
    write_sorted_lines,
)

__all__ = [
    "check_no_overlap",
    "load_lines",
    "put_cells",
    "read_cell_table",
    "read_documents",
    "read_line_table",
    "read_lines",
    "read_numbered_text",
    "replace_output",
    "replace_table",
    "scan_cells",
    "snapshot",
    "table_path",
    "to_cells",
    "write_kv_text",
    "write_lines",
    "write_single_sorted_file",
    "write_sorted_lines",
]
