"""Parsing of the two raw line formats: click lines and edge-list lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit value, as text: ids must not exceed it.
_MAX_LONG = "9223372036854775807"

# Classes of an edge-list line.
COMMENT, BLANK, VALID, MALFORMED = "comment", "blank", "valid", "malformed"


def split_click_line(line: Column | str) -> tuple[Column, Column]:
    """(query, url) of a ``query TAB url`` line.

    Only the first tab separates; later tabs belong to the URL. A line
    without a tab is all query, with an empty URL. Nothing is trimmed.
    """
    col = F.col(line) if isinstance(line, str) else line
    tab = F.instr(col, "\t")
    query = F.substring_index(col, "\t", 1)
    url = F.when(tab > 0, col.substr(tab + 1, F.length(col))).otherwise(F.lit(""))
    return query, url


def edge_line_fields(line: Column | str) -> Column:
    """The tab-separated fields of an edge-list line."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, "\t")


def edge_field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is shorter."""
    return F.get(fields, i)


def _is_id(field: Column) -> Column:
    """A non-empty run of ASCII digits whose value fits a signed 64-bit int."""
    digits = F.regexp_replace(field, r"^0+(?=.)", "")
    fits = (F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= F.lit(_MAX_LONG)))
    return F.coalesce(field.rlike(r"^[0-9]+\z") & fits, F.lit(False))


def edge_line_class(line: Column | str) -> Column:
    """'comment', 'blank', 'valid' or 'malformed'.

    Empty lines are blank and lines starting with '#' are comments; both
    are skipped. Any other line is valid when its first two tab-separated
    fields are ids (see ``_is_id``); more fields are allowed and ignored.
    """
    col = F.col(line) if isinstance(line, str) else line
    fields = edge_line_fields(col)
    ok = (F.size(fields) >= 2) & _is_id(edge_field(fields, 0)) & _is_id(edge_field(fields, 1))
    return (
        F.when(col == "", F.lit(BLANK))
        .when(col.startswith("#"), F.lit(COMMENT))
        .when(ok, F.lit(VALID))
        .otherwise(F.lit(MALFORMED))
    )
