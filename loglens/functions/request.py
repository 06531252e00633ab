"""Column expressions over the request text and the status code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_tokens(request: Column) -> Column:
    """URL occurrences of a request: the tokens between single spaces that start with
    ``/``. Case, query strings and Unicode are kept; ``http://`` tokens and the empty
    tokens of a double space are not URLs; a request with two such tokens has two."""
    return F.filter(F.split(request, " "), lambda t: t.startswith("/"))


def request_pieces(request: Column) -> Column:
    """Pieces of the request between runs of one or more spaces, in order."""
    return F.regexp_extract_all(request, F.lit("[^ ]+"), 0)


def method(request: Column) -> Column:
    return F.try_element_at(request_pieces(request), F.lit(1))


def page(request: Column) -> Column:
    return F.try_element_at(request_pieces(request), F.lit(2))


def protocol(request: Column) -> Column:
    return F.try_element_at(request_pieces(request), F.lit(3))


def extension(page_col: Column) -> Column:
    """File type of a page: the text after the last ``.`` of its last path segment,
    query string cut off, in lower case; the empty string when the name has no dot."""
    path = F.substring_index(page_col, "?", 1)
    name = F.substring_index(path, "/", -1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def status_class(status: Column) -> Column:
    """``2xx`` for 206, ``4xx`` for 404; NULL for a NULL status."""
    return F.concat(F.floor(status / 100).cast("long").cast("string"), F.lit("xx"))
