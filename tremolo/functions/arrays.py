"""Array encodings of examples: float vectors, one-hot targets, integer spike inputs, readouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_vector(*cols: str | Column) -> Column:
    """The columns as one single-precision array; a NULL value stays NULL inside it."""
    return F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]).cast("array<float>")


def one_hot(label: Column | str, n: int = 2) -> Column:
    """``n``-wide one-hot target: class 0 -> [1, 0], class 1 -> [0, 1]."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: (k == lab).cast("long"))


def repeat_steps(features: Column | str, steps: int) -> Column:
    """The vector repeated over ``steps`` time steps: ``array<array<float>>`` of shape (T, 16)."""
    vec = F.col(features) if isinstance(features, str) else features
    return F.array_repeat(vec, steps)


def scale_to_int(features: Column | str, scale: float = 100.0) -> Column:
    """Each single-precision value widened to double, times ``scale``, truncated toward zero.

    No clipping. So 0.35f gives 34 and -0.019f gives -1. NULL stays NULL.
    """
    vec = F.col(features) if isinstance(features, str) else features
    return F.transform(vec, lambda x: (x.cast("double") * F.lit(float(scale))).cast("long"))


def argmax_class(scores: Column | str) -> Column:
    """Zero-based index of the largest value; the first wins a tie, so [0, 0] gives 0."""
    arr = F.col(scores) if isinstance(scores, str) else scores
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def spike_readout(raster: Column | str) -> tuple[Column, Column]:
    """Output at the last step, and that vector's last element."""
    arr = F.col(raster) if isinstance(raster, str) else raster
    last_step = F.element_at(arr, -1)
    return last_step, F.element_at(last_step, -1)


def transform_examples(features: Column | str, *fns) -> Column:
    """Apply caller-supplied ``Column -> Column`` transforms to a feature vector, in order."""
    col = F.col(features) if isinstance(features, str) else features
    for fn in fns:
        col = fn(col)
    return col
