"""Sinks: ordered text reports and tab-separated tables."""

from feedlens.sinks.reports import (
    SortKey,
    fmt_number,
    fmt_text,
    key,
    ordered_lines,
    read_tsv,
    tsv_line,
    write_lines,
    write_tsv,
)

__all__ = [
    "SortKey",
    "fmt_number",
    "fmt_text",
    "key",
    "ordered_lines",
    "read_tsv",
    "tsv_line",
    "write_lines",
    "write_tsv",
]
