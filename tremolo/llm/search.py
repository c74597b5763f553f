"""Ranked lexical search for many items at once, with shared parts of queries computed once.

Items have many terms in common. Sets of terms that several items share are found first; a document
gets one partial score for each such set, and the scores of items are put together from these along
a graph in which larger sets are made of smaller ones. Documents are scored where they lie, and each
task passes on only its best ones.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, stored
from tremolo.session import ship_package

TOP = 50
#: Items scored in one pass over the documents, on average.
ITEMS = 500
#: Documents scored together in a task.
DOCS = 256
#: Stands for a missing doc_id while documents are ranked.
LAST = (1 << 63) - 1

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case, as UTF-8."""
    return _WORD.findall((text or "").encode().translate(_LOWER))


def share_sums(items: list[set[int]], terms: int) -> tuple[list[list[int]], list[list[int]]]:
    """The sums to compute so that every item is a sum of few parts: (shared, items).

    Numbers below ``terms`` are terms, those from there on the ``shared`` sums in their order; each
    is a list of such parts. Terms that the same items hold are summed first. Then the two parts that
    most items have in common become a sum of their own, until no two parts are common to two items.
    """
    holders, left, shared = defaultdict(set), [set(i) for i in items], []
    for number, item in enumerate(items):
        for term in item:
            holders[term].add(number)

    def share(parts: list[int], users: set[int]) -> int:
        shared.append(parts)
        for number in users:
            left[number] -= set(parts)
            left[number].add(terms + len(shared) - 1)
        for part in parts:
            holders[part] = holders[part] - users
        holders[terms + len(shared) - 1] = set(users)
        return terms + len(shared) - 1

    alike = defaultdict(list)
    for term, users in sorted(holders.items()):
        alike[frozenset(users)].append(term)
    for users, parts in alike.items():
        if len(users) > 1 and len(parts) > 1:
            share(parts, set(users))
    common = [sorted(p for p in item if len(holders[p]) > 1) for item in left]
    pairs = Counter(pair for parts in common for pair in combinations(parts, 2))
    heap = [(-n, a, b) for (a, b), n in pairs.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        n, a, b = heapq.heappop(heap)
        users = holders[a] & holders[b]
        if len(users) < 2:
            continue
        if len(users) < -n:
            heapq.heappush(heap, (-len(users), a, b))
            continue
        made = share([a, b], users)
        beside = Counter(p for number in users for p in left[number] if p != made)
        for part, n in beside.items():
            if n > 1:
                heapq.heappush(heap, (-n, part, made))
    return shared, [sorted(item) for item in left]


class SharedScores:
    """Scores of items for many documents, from the contributions of their terms."""

    def __init__(self, items: list[set[int]], terms: int):
        shared, wholes = share_sums(items, terms)
        depth = [0] * terms
        for parts in shared:
            depth.append(1 + max(depth[p] for p in parts))
        last = max(depth, default=0) + 1
        # Sums of one depth need only those before them, so each depth is one step.
        order = sorted(range(terms, len(depth)), key=depth.__getitem__)
        place = {old: terms + new for new, old in enumerate(order)}
        sums = [(depth[old], shared[old - terms]) for old in order] + [(last, parts) for parts in wholes]
        self.terms, self.rows, self.steps = terms, terms + len(sums), []
        for level in range(1, last + 1):
            parts = [[place.get(p, p) for p in ps] for d, ps in sums if d == level]
            if parts:
                starts = np.cumsum([0, *map(len, parts[:-1])])
                first = self.steps[-1][0] + len(self.steps[-1][2]) if self.steps else terms
                self.steps.append((first, np.concatenate(parts).astype(int), starts))
        self.items = len(items)

    def scores(self, term: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """One row for each item, one column for each document."""
        sums = np.zeros((self.rows, docs), np.int64)
        sums[term, doc] = value
        for first, parts, starts in self.steps:
            sums[first : first + len(starts)] = np.add.reduceat(sums[parts], starts, axis=0)
        return sums[self.rows - self.items :]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each item, by falling score and ascending document; last, their ranks."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    keep = rank < top
    return item[keep], score[keep], doc[keep], rank[keep]


def _search_block(rows: DataFrame, items: dict, top: int) -> DataFrame:
    """item (its place in ``items``), doc_id and score of the best documents, by task of the scan."""
    spark = rows.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}

    def count(batches):
        for part in chunks(batches):
            found = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = terms_of(text)
                if words:
                    held = Counter(map(vocabulary.get, words))
                    held.pop(None, None)
                    found.append((doc_id, len(words), [*held], [*held.values()]))
            yield arrow_batch(["doc_id", "size", "terms", "counts"], ["long", "long", "array<int>", "array<long>"],
                              zip(*found) if found else [[]] * 4)

    counted = stored(rows.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<long>"), "term_counts")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * n + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    sums = SharedScores([{vocabulary[t] for t in terms} for terms in items.values()], len(vocabulary))

    def score(batches):
        best, floor = (np.zeros(0, np.int64),) * 3, np.ones(sums.items, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS):
                part = batch.slice(start, DOCS)
                ids, size = (part.column(i).to_numpy() for i in (0, 1))
                doc = np.repeat(np.arange(len(ids)), np.diff(part.column(2).offsets.to_numpy()))
                term, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                length = 50 + 50 * size * n // total
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                scores = sums.scores(term, doc, value, len(ids))
                item, column = np.nonzero(scores >= floor[:, None])
                found = item, scores[item, column], ids[column]
                *best, rank = _best(*map(np.concatenate, zip(best, found)), top)
                full = rank == top - 1
                floor[best[0][full]] = best[1][full]
        yield arrow_batch(["item", "score", "doc_id"], ["int", "long", "long"], best)

    return counted.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST))).mapInArrow(score, "item int, score long, doc_id long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block: int = ITEMS) -> DataFrame:
    """The ``top`` documents for each item by a BM25-like score in whole numbers.

    ``items`` has item_id and text, ``docs`` has doc_id and text; only these are read. Returns item_id,
    rank (from 1), doc_id and score; equal scores by ascending doc_id, a missing one last. A term's weight
    is floor(1000 ln((2N + 2) / (2 df + 1))) over the N documents with a term; its part in a score is the
    weight times 10**9 tf div (1000 tf + 20 m), with m = 50 + (50 n N div L) for a document of n terms and
    L terms in all. Documents that score 0 are left out, as are items and documents without terms (also
    null texts). Repeated documents are ranked one by one; rows of one item_id count as one item with all
    their terms. Items are taken in blocks of about ``block``, with one pass over all documents for each,
    so memory depends on neither table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", F.col("text").cast("string").alias("text"))
    blocks = max(1, math.ceil(asked.count() / block))
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(blocks):
        wanted = defaultdict(set)
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect():
            wanted[item_id].update(terms_of(text))
        wanted = {i: terms for i, terms in wanted.items() if terms}
        if not wanted:
            continue
        best = _search_block(rows, wanted, top)
        order = [F.desc("score"), F.asc("doc_id")]
        # Two steps, so that no task sees the best of all tasks.
        some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(wanted)], f"place int, item_id {kind}")
        result = result.union(best.join(F.broadcast(names), F.col("item") == F.col("place")).select(
            "item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score"
        ))
    return result


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search_documents(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
