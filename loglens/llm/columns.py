"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
SPACES = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses
    it. A plain column would be copied into every use, and inside a lambda function it
    would be computed anew for every element."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text in order; none for a NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
