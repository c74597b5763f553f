"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Every text gets a vector of log-transformed statistics. For each language and source, the minimum
covariance determinant (MCD) method looks for the share ``core`` of the vectors with the tightest
covariance: from each of several starts, it keeps the nearest vectors by Mahalanobis distance, takes
their mean and covariance, and repeats until no determinant falls any more. The start that reached the
smallest determinant gives the estimate. Documents far from it are rejected. A group of few documents
would be its own yardstick; its documents are held against their whole language, or all documents.

Each repetition is one aggregation: vectors are summed per group and distance class, and a group's
estimate comes from its nearest classes, a table bounded by groups x classes. Vectors are kept as
integers, so sums and verdicts are the same in any order of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, stored, text_bytes
from tremolo.llm.words import window_hashes, word_hashes
from tremolo.session import ship_package

#: Names of the transformed statistics, each round(SCALE * value).
VECTOR = ("z_word_length", "z_symbols", "z_marks", "z_capitals", "z_repeats")
SCALE = 256
#: Standard deviation below which a statistic counts as constant noise, in its own unit.
FLOOR = (0.08, 0.35, 0.25, 0.35, 0.35)
#: Squared distances are put into classes of a sixteenth of a power of two.
CLASSES = 16
#: Documents that a group's own estimate needs.
LEAST = 50
#: Repetitions at most, and the share by which a determinant has to fall for another one.
STEPS, GAIN = 10, 0.01
#: Groups are estimated by language and source, by language, and as a whole; ``level`` tells which.
_GROUP = ["level", "lang", "source"]
_GROUP_KINDS = "level int, lang string, source string, start int, n long, determinant double, "

MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words
WINDOW = 8

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"


def _repeated_words(windows: np.ndarray) -> int:
    """Words in windows that occur twice or more."""
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(windows) + WINDOW, np.int64)
    edges[:-WINDOW] += twice
    edges[WINDOW:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _statistics(column: pa.Array) -> list[np.ndarray]:
    """The five counts, then the transformed vector, of every text."""
    data, offsets = text_bytes(column)
    hashes, words = word_hashes(data, offsets, lower=False)
    windows = window_hashes(hashes, WINDOW)
    twin = np.concatenate([[0], np.cumsum(np.concatenate([hashes[1:] == hashes[:-1], [False]]))]) if len(hashes) else np.zeros(1)
    rows = np.zeros((len(offsets) - 1, len(_COUNTS) + 3), np.int64)
    for i, text in enumerate(column.cast(pa.binary()).to_pylist()):
        text = text or b""
        a, b = words[i], words[i + 1]
        points = len(text) - int(np.count_nonzero((data[offsets[i] : offsets[i + 1]] & 0xC0) == 0x80))
        rows[i] = (
            b - a, points - (len(text) - len(text.translate(None, _SPACES))),
            len(text) - len(text.translate(None, _SYMBOLS)), _repeated_lines(text),
            _repeated_words(windows[a : max(a, b - WINDOW + 1)]),
            len(text) - len(text.translate(None, b"!?;:\"")),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            twin[max(a, b - 1)] - twin[a],
        )
    n, chars, symbols, _, repeated, marks, capitals, twins = (rows[:, i].astype(float) for i in range(rows.shape[1]))
    n, chars = np.maximum(n, 1), np.maximum(chars, 1)
    vector = (
        np.log(chars / n),
        np.log(0.01 + symbols / n),
        np.log(0.05 + marks / n),
        np.log(0.02 + capitals / chars),
        np.log(0.02 + (twins + repeated) / n),
    )
    return [rows[:, i] for i in range(len(_COUNTS))] + [np.rint(SCALE * v).astype(np.int64) for v in vector]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the five counts and the integer vector of every document."""
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.col("text").cast("string"),
    )
    names = ["doc_id", "lang", "source", *_COUNTS, *VECTOR]
    kinds = ["long", "string", "string"] + ["long"] * (len(names) - 3)

    def run(batches):
        for part in chunks(batches):
            yield arrow_batch(names, kinds, [*part.columns[:3], *_statistics(part.column(3))])

    return rows.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _distance(estimate: str = "") -> F.Column:
    """Squared Mahalanobis distance to the estimate in columns m0.., w00.. (inverse covariance)."""
    d = [F.col(v) / F.lit(float(SCALE)) - F.col(f"m{i}") for i, v in enumerate(VECTOR)]
    terms = [d[i] * d[j] * F.col(f"w{i}{j}") * (1 if i == j else 2) for i in range(len(d)) for j in range(i, len(d))]
    return sum(terms[1:], terms[0])


def _estimate_columns() -> list[str]:
    k = range(len(VECTOR))
    return [f"m{i}" for i in k] + [f"w{i}{j}" for i in k for j in k if j >= i]


def _estimate(mean: np.ndarray, covariance: np.ndarray) -> list[float]:
    """Determinant, mean and inverse covariance."""
    covariance = covariance + np.diag(np.square(FLOOR))
    inverse = np.linalg.inv(covariance)
    return [float(np.linalg.det(covariance)), *mean, *(inverse[i, j] for i in range(len(mean)) for j in range(i, len(mean)))]


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Two starts for every group: medians and quartile distances, and plain means and deviations."""
    bounds = F.array(*(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000) for v in VECTOR))
    means, deviations = (F.array(*(f(v) for v in VECTOR)) for f in (F.avg, F.stddev_pop))
    names = _estimate_columns()

    def run(frames):
        for frame in frames:
            rows = []
            for *group, n, q, mean, deviation in frame.itertuples(index=False):
                q = np.stack(q).astype(float) / SCALE
                starts = [(q[:, 1], (q[:, 2] - q[:, 0]) / 1.35), (np.array(mean) / SCALE, np.array(deviation) / SCALE)]
                rows += [[*group, k, n, *_estimate(m, np.diag(np.square(d)))] for k, (m, d) in enumerate(starts)]
            yield pd.DataFrame(rows, columns=[*_GROUP, "start", "n", "determinant", *names])

    groups = vectors.groupBy(*_GROUP).agg(
        F.count("*").alias("n"), bounds.alias("q"), means.alias("mean"), deviations.alias("deviation")
    )
    return groups.mapInPandas(run, _GROUP_KINDS + ", ".join(f"{n} double" for n in names))


def _concentrate(vectors: DataFrame, estimates: DataFrame, core: float) -> DataFrame:
    """Mean and covariance of the ``core`` share of each group that lies nearest to each of its estimates."""
    k, names = range(len(VECTOR)), _estimate_columns()
    near = _with_estimates(vectors, estimates).withColumn(
        "class", F.ceil(CLASSES * F.log2(_distance() + F.lit(2.0**-6))).cast("int")
    )
    sums = [F.sum(VECTOR[i]).alias(f"s{i}") for i in k]
    sums += [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s{i}{j}") for i in k for j in k if j >= i]
    classes = near.groupBy(*_GROUP, "start", "class").agg(F.count("*").alias("count"), *sums)

    def refit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("class")
        n = frame["count"].cumsum()
        kept = frame[(n - frame["count"] < core * n.iloc[-1])]
        total = float(kept["count"].sum())
        mean = np.array([kept[f"s{i}"].sum() for i in k], float) / total / SCALE
        square = np.zeros((len(k), len(k)))
        for i in k:
            for j in range(i, len(k)):
                square[i, j] = square[j, i] = float(kept[f"s{i}{j}"].sum()) / total / SCALE**2 - mean[i] * mean[j]
        # The core's spread understates that of a normal population; widen it to match.
        row = [*frame[[*_GROUP, "start"]].iloc[0], n.iloc[-1], *_estimate(mean, square / _shrinkage(core))]
        return pd.DataFrame([row], columns=[*_GROUP, "start", "n", "determinant", *names])

    return classes.groupBy(*_GROUP, "start").applyInPandas(refit, _GROUP_KINDS + ", ".join(f"{n} double" for n in names))


def _tightest(vectors: DataFrame, core: float) -> DataFrame:
    """For every group, the estimate with the smallest determinant that any start reaches."""
    estimates = stored(_first_estimates(vectors), "quality_estimates")
    for step in range(STEPS):
        before = estimates.select(*(F.col(c).alias(f"old_{c}") for c in [*_GROUP, "start", "determinant"]))
        estimates = stored(_concentrate(vectors, estimates, core), "quality_estimates")
        same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in [*_GROUP, "start"]]
        fell = estimates.join(before, same).where(F.col("determinant") < (1 - GAIN) * F.col("old_determinant"))
        # The first estimates have no correlations, so their determinants don't compare.
        if step and not fell.limit(1).count():
            break
    columns = [c for c in estimates.columns if c not in _GROUP]
    best = estimates.groupBy(*_GROUP).agg(F.min_by(F.struct(*columns), F.struct("determinant", "start")).alias("best"))
    return best.select(*_GROUP, "best.*")


def _serving(estimates: DataFrame) -> DataFrame:
    """For every language and source, the estimate that its documents are held against."""
    names = ["n", *_estimate_columns()]
    own, of_lang, whole = (
        estimates.where(F.col("level") == k).select("lang", "source", F.struct(*names).alias(f"e{k}")) for k in range(3)
    )
    of_lang = of_lang.select(F.col("lang").alias("of_lang"), "e1")
    chosen = own.join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(whole.select("e2")))
    best = F.when(F.col("e0.n") >= LEAST, F.col("e0")).when(F.col("e1.n") >= LEAST, F.col("e1")).otherwise(F.col("e2"))
    return chosen.select(F.lit(0).alias("level"), "lang", "source", best.alias("e")).select(*_GROUP, "e.*")


def _chi_square(x: float) -> float:
    """Share of a chi-square variable with five degrees of freedom below ``x``."""
    r = math.sqrt(x)
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) * math.exp(-x / 2) * (r + r**3 / 3)


def _chi_square_limit(share: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle) < share else (low, middle)
    return high


def _shrinkage(core: float) -> float:
    """Variance of the nearest ``core`` share of a normal population over that of the whole."""
    x = _chi_square_limit(core)
    seven = _chi_square(x) - math.sqrt(2 / math.pi) * math.exp(-x / 2) * x**2.5 / 15
    return seven / core


def _with_estimates(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    groups = estimates.withColumnsRenamed({c: f"of_{c}" for c in _GROUP})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _GROUP]
    return vectors.join(groups, same, "left").drop(*(f"of_{c}" for c in _GROUP))


def judge_quality(docs: DataFrame, core: float = 0.75, rejected: float = 1e-9) -> DataFrame:
    """Whether each document is worth keeping.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (Mahalanobis) and kept. ``base_failed`` holds for texts under 20 words or
    with over 30% of their words in repeated 8-word windows. Others are rejected when their squared
    distance exceeds the chi-square quantile that a share ``rejected`` of normal vectors would
    exceed. A null or empty text has no words and fails; a null language or source forms a group of
    its own. A group of under LEAST documents is held against its language, and a small language against all. ``core`` is the share of a group that its estimate trusts.
    """
    table = stored(text_statistics(docs), "text_statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    )
    none = F.lit(None).cast("string")
    levels = F.array(*(F.struct(F.lit(k).alias("level"), lang.alias("lang"), source.alias("source")) for k, (lang, source) in enumerate(
        [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)])))
    vectors = table.where(~F.col("base_failed")).select(F.explode(levels).alias("group"), *VECTOR).select("group.*", *VECTOR)
    serving = stored(_serving(_tightest(vectors, core)), "quality_estimates")
    limit = _chi_square_limit(1 - rejected)
    judged = _with_estimates(table.withColumn("level", F.lit(0)), serving).withColumn("squared", _distance())
    return judged.select(
        "doc_id", "lang", "source", *_COUNTS, "base_failed",
        F.sqrt("squared").alias("distance"),
        (~F.col("base_failed") & F.coalesce(F.col("squared") <= limit, F.lit(False))).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(read_documents(spark, root))
