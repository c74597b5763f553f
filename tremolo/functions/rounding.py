"""Rounding of doubles by their exact value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exactly(value: Column, places: int) -> Column:
    """``value`` to the nearest decimal of ``places``; an exact tie goes away from zero.

    Spark's ``round`` goes by the shortest decimal text instead: 0.37925 is stored just below the tie and
    gives 0.3792 here, but 0.3793 there.
    """
    scale = 10**places
    size = F.abs(value)
    below = F.floor(size * scale)
    # Twice the distance from the tie. Both halves of the number have so few bits that no step rounds.
    high = size.cast("float").cast("double")
    over = (high * (2 * scale) - (2 * below + 1).cast("double")) + (size - high) * (2 * scale)
    rounded = F.signum(value) * (below + (over >= 0).cast("long")) / scale
    return F.when(size < float(1 << 52) / (2 * scale), rounded).otherwise(value)
