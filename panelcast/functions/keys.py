"""Key extraction from identifiers and digit-only text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column | str) -> Column:
    """The whole number written in ``text`` if it is only digits, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("long"))


def key_from_geo_id(geo_id: Column | str, sep: str = "US") -> Column:
    """The integer after the last ``sep`` of a geographic id; leading zeros go.

    ``0500000US01001`` gives 1001.  An id without ``sep``, or without digits after it, gives null.
    """
    c = F.col(geo_id) if isinstance(geo_id, str) else geo_id
    tail = F.substring_index(c, sep, -1)
    return F.when(c.contains(sep), digits_to_long(tail))
