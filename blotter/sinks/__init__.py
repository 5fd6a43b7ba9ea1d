"""Writers: pipe-delimited export, indexed CSV, plain text lines and text previews."""

from blotter.sinks.text import (
    write_delimited,
    write_indexed_csv,
    write_lines,
    render_preview,
    write_preview,
)

__all__ = ["write_delimited", "write_indexed_csv", "write_lines", "render_preview", "write_preview"]
