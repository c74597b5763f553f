"""Mixing sources to target weights by apportionment of equal-sized blocks of words.

Each source's target is a share of all words by weight, up to a number of passes over the source.
The total is cut into blocks of ``BLOCK`` words, and blocks are apportioned to sources by
Sainte-Laguë: the next block always goes to the highest quotient target / (2 * blocks + 1). A
source's blocks are apportioned to its shards in the same way. Within a shard, documents stand in
a seeded random order, end to end, and the shard's quota takes whole blocks from the beginning,
starting over when all words are taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, stored, text_bytes
from tremolo.operators.joins import checked_broadcast
from tremolo.llm.words import SPACE, word_hashes
from tremolo.session import ship_package

#: Words in a block, at most; a source's mix misses its target by less than a block, plus one at most
#: where the target is as many passes over the source as are allowed.
BLOCK = 32
#: Blocks that the smallest target has at least, as long as a block has a word.
LEAST_BLOCKS = 16
WEIGHTS = (5, 2, 1)
PASSES = 3
#: Rows of a source that share a shard, on average.
SHARD_ROWS = 20_000


def apportion(votes: Sequence[float], limits: Sequence[int], seats: int) -> list[int]:
    """Sainte-Laguë: ``seats`` by highest quotients votes / (2 * seats + 1), within ``limits``.

    Starts from the rounded proportional shares, which are the result for some number of seats,
    and gives or takes single seats from there. Ties go to the first.
    """
    total = float(sum(votes))
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    given = [min(limit, int(v / total * seats + 0.5)) for v, limit in zip(votes, limits)]
    spare = seats - sum(given)
    if spare > 0:
        heap = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, given, limits)) if g < m and v > 0]
        heapq.heapify(heap)
        while spare and heap:
            _, i = heapq.heappop(heap)
            given[i] += 1
            spare -= 1
            if given[i] < limits[i]:
                heapq.heappush(heap, (-votes[i] / (2 * given[i] + 1), i))
    else:
        heap = [(v / (2 * g - 1), -i) for i, (v, g) in enumerate(zip(votes, given)) if g > 0]
        heapq.heapify(heap)
        while spare:
            _, i = heapq.heappop(heap)
            given[-i] -= 1
            spare += 1
            if given[-i]:
                heapq.heappush(heap, (votes[-i] / (2 * given[-i] - 1), i))
    return given


def targets(sizes: Sequence[int], weights: Sequence[float], passes: float) -> list[float]:
    """Shares of the total size by weight; what exceeds ``passes`` times a size goes to the others."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > passes * sizes[i]}
        for i in full or open_:
            out[i] = float(passes * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words (``size``) of every row."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))

    def run(batches):
        for part in chunks(batches):
            data, offsets = text_bytes(part.column(2))
            yield arrow_batch(["doc_id", "source", "size"], ["long", "string", "long"], [
                part.column(0), part.column(1), _count_words(data, offsets),
            ])

    return rows.mapInArrow(run, "doc_id long, source string, size long")


def _count_words(data, offsets):
    _, words = word_hashes(data, offsets, lower=False)
    return words[1:] - words[:-1]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES, block: int = BLOCK, seed: int = 7,
) -> DataFrame:
    """How many words the mix takes from each document.

    ``weights`` go to the sources in code point order, null last, repeating. Returns doc_id, source,
    size (words), source_size, target (words of its source), taken (repeats counted). No document is
    taken more than ``passes`` times; only the last one reached in a shard can be taken in part, from
    its beginning. Blocks are smaller where a source is tiny. Texts without words take nothing. Repeated rows count as often as they occur. The
    same input and seed give the same mix. Totals of sources pass through Spark's driver, one row for
    each source; nothing else does.
    """
    spark = docs.sparkSession
    sized = stored(word_counts(docs), "word_counts")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], passes)
    block = max(1, min(block, int(min((w for w in wanted if w > 0), default=0)) // LEAST_BLOCKS))
    quotas = apportion(wanted, [passes * s // block for s in sizes], round(sum(wanted) / block))
    sources = spark.createDataFrame(
        [(r["source"], r["size"], w, q, max(1, -(-r["n"] // SHARD_ROWS))) for r, w, q in zip(totals, wanted, quotas)],
        "name string, source_size long, target double, quota long, shards long",
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = (
        sized.join(checked_broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), "shards"))
    )
    shards = placed.groupBy("name", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("quota")
    ).groupBy("name").applyInPandas(
        lambda frame: _shard_quotas(frame, passes, block), "name string, shard long, shard_size long, words long"
    ).withColumnsRenamed({"name": "in_name", "shard": "in_shard"})
    line = Window.partitionBy("name", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(line), F.lit(0))
    rest = F.col("words") - F.col("rounds") * F.col("shard_size")
    return (
        placed.withColumn("before", before)
        .join(shards, F.col("name").eqNullSafe(F.col("in_name")) & (F.col("shard") == F.col("in_shard")))
        .withColumn("rounds", F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
            .cast("long").alias("taken"),
        )
    )


def _shard_quotas(frame: pd.DataFrame, passes: int, block: int) -> pd.DataFrame:
    """Blocks of one source for each of its shards, in words."""
    frame = frame.sort_values("shard", ignore_index=True)
    sizes = frame["shard_size"].tolist()
    blocks = apportion(sizes, [passes * s // block for s in sizes], int(frame["quota"].iloc[0]))
    return frame[["name", "shard", "shard_size"]].assign(words=[b * block for b in blocks])


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as ``mix`` takes them, with the columns of ``docs``.

    A document taken in part keeps its first words, cut at white space. Rows that repeat a doc_id
    share what was taken from that id evenly.
    """
    ship_package(docs.sparkSession)
    share = mix.groupBy("doc_id").agg(
        F.floor(F.sum("taken") / F.count("*")).cast("long").alias("__taken"), F.max("size").alias("__size")
    ).where("__taken > 0").withColumnRenamed("doc_id", "__id")
    names = docs.columns

    @F.pandas_udf("string")
    def head(text: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([_first_words(t, n) for t, n in zip(text, words)])

    left = F.col("__taken") % F.col("__size")
    parts = F.concat(
        F.array_repeat(F.lit(0).cast("long"), F.floor(F.col("__taken") / F.col("__size")).cast("int")),
        F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<bigint>")),
    )
    taken = docs.join(share, F.col("doc_id") == F.col("__id")).withColumn("__words", F.explode(parts))
    cut = taken.withColumn("text", F.when(F.col("__words") > 0, head("text", "__words")).otherwise(F.col("text")))
    if "n_chars" in names:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*names)


def _first_words(text: str | None, words: int) -> str | None:
    """The text up to the end of its word number ``words``; all of it for 0."""
    if not text or not words:
        return text
    import numpy as np

    raw = text.encode("utf-8", "surrogatepass")
    inside = ~SPACE[np.frombuffer(raw, np.uint8)]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False))
    return text if words > len(ends) else raw[: ends[words - 1] + 1].decode("utf-8", "surrogatepass")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the standard mix takes from every document."""
    return mix_sources(read_documents(spark, root))
