"""Join helpers: broadcast only what has a checked size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows above which a derived lookup table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table to the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike cached or local copies.
    """
    from tremolo.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    # Fresh column identities, so the table joins back to the plan it was derived from.
    return stored.select(*[F.col(c).alias(c) for c in stored.columns])


def size_checked(stored: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of an already materialized table only when its row count is within ``max_rows``."""
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize ``small``; hint a broadcast only when its row count is within ``max_rows``.

    Above the limit the table is returned unhinted and Spark plans a shuffle join
    (or AQE converts it at run time if it turns out small after all).
    """
    return size_checked(materialize(small), max_rows)
