"""Hash positions used by the bitmap visitor count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_

BITMAP_BITS = 31  # a 2^31-bit bitmap, one position per hashed user id


def hash31(text: str | Column, bits: int = BITMAP_BITS) -> Column:
    """Polynomial hash of a string into ``bits`` bits.

    Starting from h = 0, for each character c: h = ((h + code(c)) * 31) mod 2^bits.
    ``pmod`` at every step keeps the value inside a long, so no overflow occurs.
    """
    modulus = F.lit(1 << bits).cast("long")
    chars = F.split(col_(text), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, c: F.pmod((h + F.ascii(c).cast("long")) * F.lit(31).cast("long"), modulus))

