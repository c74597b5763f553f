"""As-of lookups and running maxima over time without one task per device.

Both cut each device's timeline into blocks (hours, or runs of sequence numbers). Within
a block a window function does the work; what happened in earlier blocks reaches it
through a small per-block summary table. A busy device therefore spreads over as many
tasks as it has blocks, and no window ever spans more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremolo.functions.time import utc_floor
from tremolo.operators.joins import checked_broadcast

#: Block length of the as-of lookup in seconds: a busy device spreads over its hours.
ASOF_BLOCK = 3600


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_order: Sequence[str],
    values: Sequence[str],
    inclusive: bool = True,
    block: int = ASOF_BLOCK,
) -> DataFrame:
    """Left rows plus, for each column in ``values``, its latest non-NULL value among right rows
    of the same ``by`` keys at or before (``inclusive``) or strictly before ``left_ts``.

    "Latest" is the greatest ``(right_ts, *right_order)``. Left columns must not clash with
    ``values``. Without a match the value is NULL.
    """
    by = list(by)
    values = list(values)
    left_cols = left.columns
    l_block = utc_floor(left_ts, block)
    r_block = utc_floor(right_ts, block)
    orders = [f"_o{i}" for i in range(len(right_order))]
    left_struct = F.struct(*[F.col(c) for c in left_cols])

    lrows = left.select(
        *[F.col(c) for c in by],
        l_block.alias("_blk"),
        F.col(left_ts).alias("_t"),
        F.lit(1 if inclusive else 0).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(o) for c, o in zip(right_order, orders)],
        *[F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values],
        left_struct.alias("_left"),
    )
    rrows = right.select(
        *[F.col(c) for c in by],
        r_block.alias("_blk"),
        F.col(right_ts).alias("_t"),
        F.lit(0 if inclusive else 1).alias("_side"),
        *[F.col(c).alias(o) for c, o in zip(right_order, orders)],
        *[F.col(v) for v in values],
        F.lit(None).cast(lrows.schema["_left"].dataType).alias("_left"),
    )
    in_block = (
        Window.partitionBy(*by, "_blk")
        .orderBy("_t", "_side", *orders)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lefts = (
        lrows.unionByName(rrows)
        .select("*", *[F.last(v, ignorenulls=True).over(in_block).alias(f"_in_{v}") for v in values])
        .where(F.col("_left").isNotNull())
    )

    # Latest non-NULL value of each earlier block, carried into every block a left row sits in.
    order_key = [F.col(right_ts).alias("_t"), *[F.col(c).alias(o) for c, o in zip(right_order, orders)]]
    last_per_block = right.groupBy(*[F.col(c) for c in by], r_block.alias("_blk")).agg(
        *[F.max(F.when(F.col(v).isNotNull(), F.struct(*order_key, F.col(v).alias("v"))))["v"].alias(v) for v in values]
    ).withColumn("_summary", F.lit(True))
    markers = lefts.select(*by, "_blk").distinct().select(
        *by, "_blk", *[F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values], F.lit(False).alias("_summary")
    )
    earlier = Window.partitionBy(*by).orderBy("_blk", "_summary").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        markers.unionByName(last_per_block)
        .select(*by, "_blk", "_summary", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values])
        .where(~F.col("_summary"))
        .drop("_summary")
    )
    joined = lefts.join(checked_broadcast(carry), [*by, "_blk"], "left")
    return joined.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        *[F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")).alias(v) for v in values],
    )


#: Sequence numbers per block of the running maximum.
SEQ_BLOCK = 1 << 16


def running_max_before(
    df: DataFrame, by: Sequence[str], order_col: str, value: Column, out_col: str, block_rows: int = SEQ_BLOCK
) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over earlier rows (smaller ``order_col``) of ``by``.

    ``order_col`` is an integer; blocks are ``order_col div block_rows``.
    """
    by = list(by)
    blocked = df.withColumn("_v", value).withColumn("_blk", F.floor(F.col(order_col) / block_rows))
    per_block = blocked.groupBy(*by, "_blk").agg(F.max("_v").alias("_bmax"))
    carry = per_block.withColumn(
        "_carry", F.max("_bmax").over(Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    ).select(*by, "_blk", "_carry")
    inside = Window.partitionBy(*by, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_in", F.max("_v").over(inside))
        .join(checked_broadcast(carry), [*by, "_blk"])
        .withColumn(out_col, F.greatest("_in", "_carry"))
        .drop("_v", "_blk", "_in", "_carry")
    )
