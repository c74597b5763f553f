"""Line deduplication by pairwise alignment.

Documents that share a long line, or a run of short ones of that length, are found through hashes. A
later document is aligned by patience diff with the earliest document that holds each of its shared
runs, and common blocks that are long enough are deleted from the later one, also those in another
order or repeated. So a passage, or a whole copy, stays where it first occurs, and a line held by a
third of all documents costs one pair for each of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, read_documents, stored, tiles
from tremolo.session import ship_package

#: Characters of a common block that is deleted; shorter ones recur by chance.
MIN_BLOCK = 40
TILE_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def patience(one: Sequence[int], two: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines, ascending in both.

    Equal lines at both ends are aligned first. Between them, lines that occur once in each part are
    anchors: the longest ascending run of them is kept, and the parts between anchors are aligned in
    the same way. A part without anchors aligns each line with the next equal one.
    """
    matched, parts = [], [(0, len(one), 0, len(two))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and one[a] == two[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and one[b - 1] == two[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(one[a:b]), Counter(two[c:d])
        place = {x: j for j, x in enumerate(two[c:d], c) if there[x] == 1 and here[x] == 1}
        anchors = _ascending([(i, place[x]) for i, x in enumerate(one[a:b], a) if x in place])
        if anchors:
            edges = [(a, c), *((i + 1, j + 1) for i, j in anchors)]
            matched += anchors
            parts += [(i, k, j, m) for (i, j), (k, m) in zip(edges, [*anchors, (b, d)])]
        else:
            later: dict[int, list[int]] = {}
            for j in range(c, d):
                later.setdefault(two[j], []).append(j)
            for i in range(a, b):
                options = later.get(one[i], [])
                k = bisect_left(options, c)
                if k < len(options):
                    matched.append((i, options[k]))
                    c = options[k] + 1
    return sorted(matched)


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs with ascending second parts (patience sorting)."""
    tops, ends, before = [], [], []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        if pile == len(tops):
            tops.append(j)
            ends.append(k)
        else:
            tops[pile], ends[pile] = j, k
        before.append(ends[pile - 1] if pile else -1)
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def runs(lines: Sequence[int], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, stop) of the shortest runs of MIN_BLOCK characters from each line on and up to each line.

    Together they cover every line of every longer block, so a block is common to two documents
    exactly where its runs are.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))]).astype(np.int64)
    n = len(ends) - 1
    stops = np.searchsorted(ends, ends[:-1] + MIN_BLOCK)
    starts = np.searchsorted(ends, ends[1:] - MIN_BLOCK, "right") - 1
    ahead, back = np.flatnonzero(stops <= n), np.flatnonzero(starts >= 0)
    starts, stops = np.concatenate([ahead, starts[back]]), np.concatenate([stops[ahead], back + 1])
    # Polynomial hashes modulo 2^64 of the line hashes; a run of one line has that line's hash.
    powers, inverses = (np.cumprod(np.array([1] + [x] * n, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.asarray(lines, np.int64).view(np.uint64) * powers[:n], out=sums[1:])
    return ((sums[stops] - sums[starts]) * inverses[starts]).view(np.int64), starts, stops


class Earlier:
    """A document that later ones are aligned with."""

    def __init__(self, lines: Sequence[int], sizes: Sequence[int]):
        self.lines, self.sizes, self.held = lines, sizes, set(lines)

    @cached_property
    def runs(self) -> np.ndarray:
        return np.unique(runs(self.lines, self.sizes)[0])

    def common_blocks(self, later: Sequence[int], sizes: Sequence[int]) -> list[int]:
        """Lines of ``later`` in blocks of at least MIN_BLOCK characters that this document has.

        An alignment keeps one order and uses each line once. Where it leaves lines that this document
        has, passages in another order, or repeated ones, are found by their runs.
        """
        out, block, last = set(), [], None
        for i, j in [*patience(self.lines, later), (-1, -1)]:
            if last != (i - 1, j - 1) and block:
                if sum(sizes[k] for k in block) >= MIN_BLOCK:
                    out.update(block)
                block = []
            block.append(j)
            last = i, j
        if any(x in self.held for j, x in enumerate(later) if j not in out):
            hashes, starts, stops = runs(later, sizes)
            known = np.isin(hashes, self.runs)
            for start, stop in zip(starts[known].tolist(), stops[known].tolist()):
                out.update(range(start, stop))
        return sorted(out)


def _repeated(docs: DataFrame) -> DataFrame:
    """(id, gone): the lines to delete from each document that has any, numbered from 0."""
    lines = F.split(F.col("text").cast("string"), "\n", -1)
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("id"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.char_length(F.trim(x))).alias("sizes"),
    ).dropDuplicates(["id"])

    def add_runs(batches):
        for batch in batches:
            found = [np.unique(runs(*x)[0]) for x in zip(*(batch.column(i).to_pylist() for i in (1, 2)))]
            yield arrow_batch(["id", "lines", "sizes", "runs"], ["long", "array<long>", "array<int>", "array<long>"],
                              [*batch.columns, found])

    texts = stored(texts.mapInArrow(add_runs, "id long, lines array<long>, sizes array<int>, runs array<long>"), "line_hashes")
    held = texts.select("id", F.explode("runs").alias("run"))
    shared = held.groupBy("run").agg(F.min("id").alias("a"), F.count("*").alias("holders")).where("holders > 1")
    pairs = stored(
        held.join(shared, "run").where("id <> a").select("a", F.col("id").alias("b")).distinct(), "line_pairs"
    )

    def align(batches):
        earlier = None
        for batch in batches:
            found = []
            for role, doc, lines, sizes in zip(*(c.to_pylist() for c in batch.columns[2:])):
                if role == 0:
                    earlier = Earlier(lines, sizes)
                else:
                    found += [(doc, k) for k in earlier.common_blocks(lines, sizes)]
            yield arrow_batch(["id", "line"], ["long", "int"], zip(*found) if found else [[], []])

    deleted = tiles(pairs, texts.drop("runs"), TILE_ROWS).mapInArrow(align, "id long, line int")
    return deleted.groupBy("id").agg(F.collect_set("line").alias("gone"))


def delete_repeated_lines(docs: DataFrame, counts: Sequence[str] = ("n_lines", "n_removed", "removed_chars")) -> DataFrame:
    """``docs`` with repeated blocks of lines deleted, and three columns about what was deleted.

    The numbers of lines, deleted lines and deleted characters are appended, under the names in ``counts``
    (replacing columns of these names);
    ``text`` keeps the other lines in their order. The earlier document is the one with the smaller
    doc_id. Null texts and rows with a null doc_id stay as they are. Rows that repeat a doc_id count as
    one document and lose the same lines.
    """
    ship_package(docs.sparkSession)
    gone = stored(_repeated(docs), "repeated_lines").select(F.col("id").alias("__id"), F.col("gone").alias("__gone"))
    names = [c for c in docs.columns if c not in counts]

    @F.pandas_udf("string")
    def rest(text: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([_without(t, g) for t, g in zip(text, gone)], dtype=object)

    # Sorted on both sides at any size, so the cost of moving texts grows evenly with the input.
    joined = docs.join(gone.hint("merge"), F.col("doc_id") == F.col("__id"), "left").withColumn(
        "__text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(rest("text", "__gone"))
    )
    return joined.select(
        *(F.col("__text").alias(c) if c == "text" else F.col(c) for c in names),
        F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0)).cast("long").alias(counts[0]),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias(counts[1]),
        F.coalesce(F.length("text") - F.length("__text"), F.lit(0)).cast("long").alias(counts[2]),
    )


def _without(text: str | None, gone: Sequence[int] | None) -> str | None:
    if text is None or gone is None:
        return text
    drop = set(gone)
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has, with their counts."""
    return delete_repeated_lines(read_documents(spark, root)).select("doc_id", "n_lines", "n_removed", "removed_chars", "text")
