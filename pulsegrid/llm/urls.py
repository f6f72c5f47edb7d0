"""URL parts and canonical forms as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"


def host(url: Column) -> Column:
    """Lower-case host without user, port and final dot; empty for a text that is no absolute URL."""
    authority = F.regexp_replace(F.regexp_extract(url, _AUTHORITY, 1), r"^.*@", "")
    return F.lower(F.regexp_replace(authority, r"\.?(:\d*)?$", ""))


def path_parts(url: Column) -> Column:
    """Non-empty path segments."""
    return F.array_remove(F.split(F.regexp_extract(url, _PATH, 1), "/"), "")


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Drops scheme, user, default port, a leading ``www.``, fragment, empty path
    segments and final slash, and sorts the query's parameters. A text that is
    no absolute URL stays as it is.
    """
    port = F.regexp_extract(F.regexp_extract(url, _AUTHORITY, 1), r":(\d+)$", 1)
    shown_port = F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port))
    parameters = F.array_sort(F.array_remove(F.split(F.regexp_extract(url, _QUERY, 1), "&"), ""))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    page = F.concat(
        F.regexp_replace(host(url), r"^www\.", ""), shown_port, F.lit("/"), F.array_join(path_parts(url), "/"), query
    )
    return F.when(host(url) == "", url).otherwise(page)
