"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_first(name: Column | str) -> Column:
    """Upper-case only the first character of ``name``.

    ``gameCube`` becomes ``GameCube`` (``initcap`` would give ``Gamecube``).
    When the upper case of the first character is longer than one character,
    as for ``ß`` (``SS``), the character stays as it is, so the result always
    has as many characters as the input. Empty strings and nulls pass through.
    """
    c = F.col(name) if isinstance(name, str) else name
    first = F.substring(c, 1, 1)
    upper_first = F.upper(first)
    head = F.when(F.length(upper_first) == 1, upper_first).otherwise(first)
    return F.concat(head, c.substr(F.lit(2), F.length(c)))
