"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each length, the polynomial hash of its first characters modulo a
prime. Differences of two entries give the hash of any span, so two spans are compared in constant
time and the longest common extension of two places is found by binary search. A fingerprint keeps
the hash of the whole text, those of its beginnings and endings on a grid, from which the common
beginning and ending of two texts can be found without the texts, and those of pieces over the whole
text. Pieces are cut where the characters just before have a certain hash, so texts that differ in
places have the same pieces between them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents
from tremolo.session import ship_package

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_341)
_BACK = pow(BASES[0], -1, PRIME)
_PRIME, _BITS, _ZERO = np.uint64(PRIME), np.uint64(31), np.uint64(0)
#: Beginnings and endings that a fingerprint keeps, at most.
GRID = 16
#: Characters that decide whether a piece ends after them, and one in how many places (a power of
#: two) is chosen.
WINDOW, SPACING = 12, 32
#: Characters of a piece, at least (but for the last) and at most.
SHORTEST, LONGEST = 16, 255
#: Ranges of doc_id that documents are dealt to, at most.
RANGES = 10_000


@lru_cache(maxsize=6)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for i in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << i, PRIME)) % np.uint64(PRIME)])
    return out


def _rest(x: np.ndarray) -> np.ndarray:
    """``x`` modulo PRIME for values under 2^62: bits above the 31st are worth one each."""
    for _ in range(2):
        x = (x & _PRIME) + (x >> _BITS)
    return np.where(x == _PRIME, _ZERO, x)


class PrefixHashes:
    """Hashes of all beginnings of a text, under two bases."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = []
        for base in BASES:
            terms = _rest(codes * _powers(base, max(14, self.length.bit_length()))[: self.length])
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))

    def span(self, start: int, stop: int) -> tuple[int, ...]:
        """Hash of a span; equal spans have equal hashes wherever they stand."""
        return tuple(
            (int(s[stop]) - int(s[start])) * pow(base, -start, PRIME) % PRIME for s, base in zip(self.sums, BASES)
        )

    def spans(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Hashes of many spans, under the first base."""
        back = _powers(_BACK, max(14, self.length.bit_length()))[: self.length + 1][starts]
        return _rest(_rest(self.sums[0][stops] - self.sums[0][starts]) * back)

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Length of the longest equal spans that begin at ``start`` here and ``at`` in ``other``."""
        low, high = 0, min(self.length - start, other.length - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(at, at + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str) -> str:
    """length:whole:beginnings:endings:pieces, in hexadecimal; the grid step is a power of two.

    A piece has eight digits of hash and two of length, so pieces take about a fifth of the text's length.
    """
    hashes = PrefixHashes(text)
    n, step = hashes.length, _step(hashes.length)
    grid = range(step, n + 1, step)
    whole = "%08x%08x" % hashes.span(0, n)
    begins = "".join("%08x" % (int(hashes.sums[0][m]) % PRIME) for m in grid)
    ends = "".join(
        "%08x" % ((int(hashes.sums[0][n]) - int(hashes.sums[0][n - m])) * pow(BASES[0], m - n, PRIME) % PRIME) for m in grid
    )
    cuts = np.array(_cuts(hashes))
    pieces = "".join("%08x%02x" % x for x in zip(hashes.spans(cuts[:-1], cuts[1:]).tolist(), np.diff(cuts).tolist()))
    return f"{n:x}:{whole}:{begins}:{ends}:{pieces}"


def _cuts(hashes: PrefixHashes) -> list[int]:
    """Where pieces begin and end, from 0 to the length of the text."""
    chosen = []
    if hashes.length > WINDOW:
        windows = hashes.spans(slice(0, -WINDOW), slice(WINDOW, None))
        chosen = (np.flatnonzero(windows & np.uint64(SPACING - 1) == 0) + WINDOW).tolist()
    cuts = [0]
    for place in [*chosen, hashes.length]:
        while place - cuts[-1] > LONGEST:
            cuts.append(cuts[-1] + LONGEST)
        if place - cuts[-1] >= SHORTEST or cuts[-1] < place == hashes.length:
            cuts.append(place)
    return cuts


def _step(length: int) -> int:
    return 1 << max(0, (length // GRID).bit_length())


def likeness(one: str, two: str) -> float:
    """Share of the longer text that the other has too, from 0 to 1; exactly 1 for equal texts.

    The larger of two measures, neither of which exceeds the true share: a common beginning and
    ending, on the grid of the longer text (up to a sixteenth of it low for each), and equal pieces,
    wherever they stand (low by the pieces that hold a difference).
    """
    if one == two:
        return 1.0
    (n, _, *first, pieces), (m, _, *second, others) = one.split(":"), two.split(":")
    lengths = int(n, 16), int(m, 16)
    steps = [_step(x) for x in lengths]
    step, covered = max(steps), 0
    for a, b in zip(first, second):
        low, high = 0, min(lengths) // step
        while low < high:  # longest equal beginning (ending) by binary search
            middle = (low + high + 1) // 2
            i, j = (8 * (middle * step // s - 1) for s in steps)
            if a[i : i + 8] == b[j : j + 8]:
                low = middle
            else:
                high = middle - 1
        covered += low * step
    common = _counted(pieces) & _counted(others)
    return max(min(covered, min(lengths)), sum(int(x[8:], 16) * k for x, k in common.items())) / max(lengths)


def _counted(pieces: str) -> Counter:
    return Counter(pieces[i : i + 10] for i in range(0, len(pieces), 10))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _range_number(column: F.Column, bounds: list[int]) -> F.Column:
    """How many of the sorted ``bounds`` are at most the column, by steps of their square root."""
    if not bounds:
        return F.lit(0)
    size = int(len(bounds) ** 0.5) + 1
    blocks = [bounds[i : i + size] for i in range(0, len(bounds), size)]
    block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda x: x <= column))
    inner = F.element_at(F.array(*(F.lit(b) for b in blocks)), F.greatest(block, F.lit(1)))
    return F.when(block == 0, 0).otherwise((block - 1) * size + F.size(F.filter(inner, lambda x: x <= column)))


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, compared with each other and the next.

    The next document is the next larger doc_id (equal ids in order of text, a null id first); after
    the last comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as empty.

    Documents are dealt to ranges of doc_id and sorted there; the first of each range also goes to
    the range before, so texts move once and no task needs more than two of them at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
    )
    n = rows.count()
    ranges = min(RANGES, max(1, n // 1000))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = rows.agg(F.percentile_approx("place", shares, 10 * RANGES)).first()[0] or []
    number = _range_number(F.col("place"), sorted(set(bounds)))
    firsts = sorted(tuple(r) for r in rows.groupBy(number.alias("range")).agg(F.min("place")).collect())
    before = spark.createDataFrame(
        [(low, firsts[i - 1][0]) for i, (_, low) in enumerate(firsts)], "first_place long, before int"
    )
    dealt = rows.withColumn("range", number.cast("int")).join(
        F.broadcast(before), F.col("place") == F.col("first_place"), "left"
    ).withColumn("to", F.explode(F.filter(
        F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("guest")),
                F.struct(F.col("before").alias("range"), F.lit(1).alias("guest"))),
        lambda x: x["range"].isNotNull(),
    ))).select("to.range", "to.guest", "place", "doc_id", "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]

    def run(batches):
        last = None
        for part in chunks(batches):
            out = []
            for at, guest, doc_id, text in zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4))):
                print_ = fingerprint(text)
                if last and last[0] == at and not last[1]:
                    changed = edited(last[3], text)
                    changed_print = fingerprint(changed)
                    out.append((
                        last[2], len(last[3]), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                        last[4], changed_print, likeness(last[4], changed_print), likeness(last[4], print_),
                    ))
                last = at, guest, doc_id, text, print_
            yield arrow_batch(names, kinds, zip(*out) if out else [[]] * len(names))

    return dealt.repartition("range").sortWithinPartitions("range", "guest", "place", "text").mapInArrow(
        run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, each beside an edited version and the next document."""
    return neighbour_fingerprints(read_documents(spark, root))
