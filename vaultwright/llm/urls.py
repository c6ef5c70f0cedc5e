"""Column expressions for parsing URLs. Any string is accepted, and missing components are returned as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

SCHEME_AND_USER_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
URL_PATTERN = (
    SCHEME_AND_USER_PATTERN
    + r"(\[[^\]/]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
HOST, PORT, PATH, QUERY = 1, 2, 3, 4


def host_labels(url: Column) -> Column:
    """Return the lowercased host labels in reverse order, top-level domain first."""
    return reverse(array_remove(split(lower(trim(_part(url, HOST))), r"\."), ""))


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments, preserving case and encoding."""
    return array_remove(split(trim(_part(url, PATH)), "/"), "")


def sanitize_url(url: Column) -> Column:
    """Strip control characters and percent-encode spaces so the URL is safe in a space-delimited line."""
    return replace(regexp_replace(trim(url), r"\p{Cntrl}", ""), lit(" "), lit("%20"))


def url_key(url: Column) -> Column:
    """Return the SURT key that web archives use to sort captures, such as ``com,example)/a?x=1&y=2``.

    The URL is lowercased and its query parameters are sorted. The scheme, default ports (80 and 443), a leading
    ``www``, a trailing slash and the fragment are removed.
    """
    url = lower(url)
    host = regexp_replace(array_join(host_labels(url), ","), ",www$", "")
    port = when(
        ~_part(url, PORT).isin("", "80", "443"), concat(lit(":"), _part(url, PORT))
    )
    query = nullif(
        array_join(sort_array(array_remove(split(_part(url, QUERY), "&"), "")), "&"),
        lit(""),
    )
    path = array_join(path_segments(url), "/")
    return sanitize_url(
        concat_ws("", host, port, lit(")/"), path, concat(lit("?"), query))
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PATTERN, group)
