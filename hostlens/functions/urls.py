"""The host rule for click URLs.

A URL is accepted when, after optional leading characters up to U+0020, it
has the scheme http, https, ftp, file or mailto (any case) followed by ':'.
With '//' next, an optional user part ending in '@' is skipped and the host
is the following run of characters other than / ? # : @ [ ] and characters
up to U+0020 (possibly empty), or a bracketed IPv6 literal; an optional
':port' may follow, then the end or '/', '?' or '#' and anything. Without
'//' the rest is empty or one optional '/' followed by a non-'/' character
and anything, and the host is empty. Trailing characters up to U+0020 are
allowed. Everything else is rejected. Hosts are kept exactly as written.

The rule is one anchored regular expression, so Spark evaluates it in the
JVM (and inside whole-stage code generation) without a Python UDF. The
same pattern also runs unchanged in DuckDB, which the tests use as a
second opinion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host rule as one regular expression; group 1 is the host.
HOST_PATTERN = (
    r"(?s)^[\x00-\x20]*(?i:https?|ftp|file|mailto):"
    r"(?://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@\[\]\x00-\x20]*)(?::[0-9]*)?(?:[/?#].*)?"
    r"|(?:/?[^/].*)?)[\x00-\x20]*\z"
)


def url_accepted(url: Column | str) -> Column:
    """True when the URL passes the host rule (false, never null, for null)."""
    col = F.col(url) if isinstance(url, str) else url
    return F.coalesce(col.rlike(HOST_PATTERN), F.lit(False))


def url_host(url: Column | str) -> Column:
    """Host of an accepted URL ('' for file:/mailto: style URLs)."""
    col = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(col, HOST_PATTERN, 1)
