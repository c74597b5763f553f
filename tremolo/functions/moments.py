"""Per-window vibration statistics as aggregate expressions.

For each channel: mean, population standard deviation, excess kurtosis
``m4 / m2^2 - 3``, skewness ``m3 / m2^1.5`` and the first central moment (always 0,
kept so the feature width stays 16). Spark's ``kurtosis`` and ``skewness`` are these
population (biased) forms and merge partial moments, so one hash aggregation with a
map-side partial step computes all of them in a single pass.

A window with a NULL reading gets NULL for all five values of that channel. A constant
window has deviation 0 and NULL kurtosis and skewness (guarded with ``min = max`` since
merged partial moments of equal values can leave rounding noise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of the five statistics, in feature order (kurtosis before skewness).
STAT_NAMES = ("mean", "std", "kurtosis", "skew", "moment1")


def window_moments(channel: str) -> list[Column]:
    """Aggregates ``{channel}_{stat}`` for the five statistics, plus ``{channel}_n_null``."""
    x = F.col(channel)
    n_null = F.count(F.lit(1)) - F.count(x)
    clean = n_null == 0
    constant = F.min(x) == F.max(x)
    return [
        F.when(clean, F.avg(x)).alias(f"{channel}_mean"),
        F.when(clean, F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(x))).alias(f"{channel}_std"),
        F.when(clean & ~constant, F.kurtosis(x)).alias(f"{channel}_kurtosis"),
        F.when(clean & ~constant, F.skewness(x)).alias(f"{channel}_skew"),
        F.when(clean, F.lit(0.0)).alias(f"{channel}_moment1"),
        n_null.alias(f"{channel}_n_null"),
    ]


def feature_columns(channels: tuple[str, ...] = ("a1", "a2", "a3"), prefix: str = "f", start: int = 1) -> list[Column]:
    """Rename ``{channel}_{stat}`` columns to ``f{k}`` in feature order."""
    out = []
    k = start
    for ch in channels:
        for stat in STAT_NAMES:
            out.append(F.col(f"{ch}_{stat}").alias(f"{prefix}{k}"))
            k += 1
    return out
