"""Zero-based positions of rows within ordered groups, without one task per group.

A ``row_number()`` over a window partitioned by a long series sends the whole series
to one task, and one series can hold a large share of all rows. Instead rows are cut
into bounded blocks that follow the group's order: each block's rows are counted
(a small table, built with map-side partial aggregation), a running sum over the
blocks gives each block's first position, and those offsets are joined back. Where a
block's integer order column is gap-free, positions are plain arithmetic and its rows
are not shuffled; only the rows of blocks with gaps go through a ``row_number()``, which
the block size bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremolo.operators.joins import materialize, size_checked

#: Rows per block: bounds the fallback window and keeps the offset table small.
BLOCK_ROWS = 1 << 16


def sequence_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str | Column],
    order_cols: Sequence[str],
    dense_col: str,
    pos_col: str = "pos",
    total_col: str = "group_rows",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``pos_col`` (0-based rank within ``group_cols`` by ``order_cols``) and ``total_col``.

    ``block_cols`` must coarsen the order: sorting by the block columns, then by
    ``order_cols``, must be the group's order. ``dense_col`` is the last (integer)
    order column; a block whose values of it have no gaps is positioned arithmetically.
    Rows must be unique by ``group_cols + order_cols``.

    ``counted`` saves a pass over ``df`` where its rows are already counted: one row per block with
    the columns that the groups and blocks are made of, and the block's number of rows (``_n``) and
    lowest and highest ``dense_col`` (``_lo``, ``_hi``).
    """
    group_cols = list(group_cols)
    blocks = [c if isinstance(c, Column) else F.col(c) for c in block_cols]
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    keys = group_cols + block_names

    if counted is None:
        stats = keyed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(dense_col).alias("_lo"),
            F.max(dense_col).alias("_hi"),
        )
    else:
        stats = counted.select(*group_cols, *[b.alias(n) for b, n in zip(blocks, block_names)], "_n", "_lo", "_hi")
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *keys,
        "_lo",
        (F.col("_n") == F.col("_hi") - F.col("_lo") + 1).alias("_dense"),
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"),
        F.sum("_n").over(by_group).alias(total_col),
    )
    stats = materialize(stats)
    helpers = [*block_names, "_lo", "_dense", "_off"]
    dense = keyed.join(size_checked(stats.where("_dense")), keys)
    positioned = dense.withColumn(pos_col, F.col("_off") + F.col(dense_col) - F.col("_lo")).drop(*helpers)
    gaps = stats.where("not _dense")
    if gaps.isEmpty():
        return positioned
    in_block = Window.partitionBy(*keys).orderBy(*order_cols)
    counted = keyed.join(size_checked(gaps), keys).withColumn(pos_col, F.col("_off") + F.row_number().over(in_block) - 1)
    return positioned.unionByName(counted.drop(*helpers))


#: Hex characters of the hash used as rank buckets: at most 16**4 offset rows.
HASH_BUCKET_CHARS = 4


def hashed_rank(
    df: DataFrame,
    hash_col: str,
    tie_cols: Sequence[str] = (),
    pos_col: str = "position",
    total_col: str = "n_total",
    bucket_chars: int = HASH_BUCKET_CHARS,
) -> DataFrame:
    """0-based global rank by a hex hash column, ascending, plus the total row count.

    A global ``row_number()`` would run in one task. Hex hashes are uniform, so their
    leading characters cut the rows into evenly sized buckets in hash order: bucket
    sizes (at most ``16**bucket_chars`` rows, a fixed bound, so broadcast) give each
    bucket's first rank, and a ``row_number()`` runs within each bucket only.
    """
    bucket = F.substring(F.col(hash_col), 1, bucket_chars)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias(total_col),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(hash_col, *tie_cols)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(pos_col, (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("long"))
        .drop("_bucket", "_off")
    )
