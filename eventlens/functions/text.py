"""Tokenising text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_


def tokens(line: str | Column, separators: str = " ,") -> Column:
    """Words of a line as an array, split at every single separator character.

    A trailing run of separators is removed first, and a line that is then
    empty has no tokens.  Empty tokens between two separators or before a
    leading separator are kept.  Nothing else is changed: tabs and other
    characters stay inside tokens and no case folding is applied.
    """
    cls = "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in separators) + "]"
    stripped = F.regexp_replace(col_(line), cls + "+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, cls, -1))
