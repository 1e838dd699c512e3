"""Column expressions shared by the readers and operators."""

from hostlens.functions.urls import HOST_PATTERN, url_accepted, url_host
from hostlens.functions.lines import (
    edge_field,
    edge_line_class,
    edge_line_fields,
    split_click_line,
)

__all__ = [
    "HOST_PATTERN",
    "url_accepted",
    "url_host",
    "edge_field",
    "edge_line_class",
    "edge_line_fields",
    "split_click_line",
]
