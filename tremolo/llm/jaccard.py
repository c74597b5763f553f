"""Similarity join on word shingles: documents linked by Jaccard similarity, and their groups.

Two sets with similarity of at least ``t`` share one of the first ``(1 - t) n + 1`` elements of
each, in any common order (prefix filtering). Shingles are ordered by how common they are, rare
ones first, so passages that many documents quote hardly ever bring documents together. Documents
that share such an element and have similar sizes meet in tiles: one document of the tile, its
centre, is compared with the others. Bit maps of the hashed sets bound the overlap from above, and
pairs within the bound are settled by intersecting the sorted sets.

Copies are one set from the start. Most near copies then join their group through a tile's
first document, or one more partner; only documents that are still in different groups are compared
with all others.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, stored, text_bytes, tiles
from tremolo.llm.components import connected
from tremolo.llm.words import mix, window_hashes, word_hashes
from tremolo.session import ship_package

SIZE = 5
THRESHOLD = 80  # percent
#: Counters of how common shingles are: a fixed 4 MB, whatever the input.
CELL_BITS = 20
SLICES = 64
#: Comparisons that a tile's centre makes in one task.
TILE_ROWS = 4096


def _shingles(column: pa.Array, levels: np.ndarray | None):
    """Sorted distinct shingles of each text; with ``levels``, common ones stand last."""
    data, offsets = text_bytes(column)
    words, begins = word_hashes(data, offsets, lower=True)
    windows = window_hashes(words, SIZE)
    if levels is not None and len(windows):
        windows = _ordered(windows, levels)
    for a, b in zip(begins, begins[1:]):
        if b - a >= SIZE:
            yield np.unique(windows[a : b - SIZE + 1])
        elif b > a:
            whole = mix(window_hashes(words[a:b], int(b - a)) + np.uint64(b - a))
            yield whole if levels is None else _ordered(whole, levels)
        else:
            yield words[:0]


def _ordered(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Hashes whose top six bits say how common their cell is."""
    cells = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return levels[cells] << np.uint64(58) | mix(hashes) >> np.uint64(6)


def _commonness(rows: DataFrame) -> np.ndarray:
    """Logarithm of the number of shingles in each cell, over all texts."""
    part = (1 << CELL_BITS) // SLICES

    def count(batches):
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for piece in chunks(batches):
            data, offsets = text_bytes(piece.column(1))
            words, _ = word_hashes(data, offsets, lower=True)
            hashes = window_hashes(words, SIZE) >> np.uint64(64 - CELL_BITS)
            cells += np.bincount(hashes.astype(np.int64), minlength=1 << CELL_BITS)
        if cells.any():
            yield arrow_batch(["slice", "cells"], ["int", "binary"],
                              [range(SLICES), [cells[i * part : (i + 1) * part].tobytes() for i in range(SLICES)]])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(cells, np.int64) for cells in table.column(1).to_pylist())
        return pa.Table.from_batches([
            arrow_batch(["slice", "cells"], ["int", "binary"], [[table.column(0)[0].as_py()], [total.tobytes()]])
        ])

    counted = rows.mapInArrow(count, "slice int, cells binary").groupBy("slice").applyInArrow(add, "slice int, cells binary")
    total = np.zeros(1 << CELL_BITS, np.int64)
    for row in counted.collect():
        total[row["slice"] * part : (row["slice"] + 1) * part] = np.frombuffer(row["cells"], np.int64)
    return np.log2(total + 1).astype(np.uint64)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parities of the set's elements in two to four times as many hashed bits as it has elements."""
    width = _width(len(shingles))
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def _width(size: float) -> int:
    """Bits of a map: a power of two that never falls as the size grows, so wide maps fold to narrow ones."""
    return 1 << max(6, math.ceil(math.log2(max(1, size))) + 1)


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    bits = np.frombuffer(bitmap, np.uint8)
    return np.bitwise_xor.reduce(bits.reshape(-1, width), axis=0)


def _within_bound(size: int, bitmap: bytes, sizes: list[int], bitmaps: list[bytes]) -> np.ndarray:
    """Which sets could be similar enough to the first one, going by sizes and bit maps alone."""
    out, sizes = np.zeros(len(sizes), bool), np.array(sizes)
    widths = np.array([min(len(b), len(bitmap)) for b in bitmaps])
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        maps = np.stack([_folded(bitmaps[i], width) for i in rows])
        apart = np.bitwise_count(maps ^ _folded(bitmap, width)).sum(axis=1, dtype=np.int64)
        most = (size + sizes[rows] - apart) // 2  # every differing bit is an element of one set only
        out[rows] = (100 + THRESHOLD) * most >= THRESHOLD * (size + sizes[rows])
    return out


def _similar(one: bytes, two: bytes) -> bool:
    """Whether two sorted sets are similar enough."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= THRESHOLD * (len(a) + len(b) - common)


def _possible(pairs: DataFrame, maps: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that their bit maps allow; ``maps`` has id, size and bitmap."""

    def run(batches):
        centre = None
        for batch in batches:
            found, start = [], 0
            a, _, roles, ids, sizes, bitmaps = (c.to_pylist() for c in batch.columns)
            for stop in [*(i for i, role in enumerate(roles) if role == 0), len(roles)]:
                if stop > start:
                    allowed = _within_bound(*centre, sizes[start:stop], bitmaps[start:stop])
                    found += [(a[start], ids[start + i]) for i in np.flatnonzero(allowed)]
                if stop < len(roles):
                    centre, start = (sizes[stop], bitmaps[stop]), stop + 1
            yield arrow_batch(["a", "b"], ["long", "long"], zip(*found) if found else [[], []])

    return tiles(pairs, maps, TILE_ROWS).mapInArrow(run, "a long, b long")


def _meeting(open_: DataFrame, maps: DataFrame, every: bool) -> DataFrame:
    """Pairs of different groups that share a shingle and that sizes and bit maps allow.

    ``open_`` has shingle, id, band and group. All holders of a shingle in one band of sizes meet each
    other and those of the band below, in tiles of about TILE_ROWS; pairs are formed inside a task and
    leave it only within the bound. With ``every``, all such pairs do, otherwise one for each document.

    A passage that the same documents quote has many shingles with the same holders; they meet at one
    of them. Holders that all belong to one group do not meet. So few bit maps have to be moved.
    """
    sent = open_.withColumn("to", F.explode(F.array("band", F.col("band") + 1)))
    blocks = sent.groupBy("shingle", "to").agg(
        F.ceil(F.count_if(F.col("band") == F.col("to")) / TILE_ROWS).alias("tiles"),
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("two"),
    ).where("tiles > 0 and low <> high").groupBy(F.col("to").alias("of_band"), "holders", "one", "two").agg(
        F.min("shingle").alias("of_shingle"), F.max("tiles").alias("tiles")
    ).select("of_shingle", "of_band", "tiles")
    home = F.pmod(F.xxhash64("id"), "tiles")
    sent = sent.join(blocks, (F.col("shingle") == F.col("of_shingle")) & (F.col("to") == F.col("of_band"))).select(
        "shingle", "to", "id", "group", (F.col("to") > F.col("band")).alias("below"), home.alias("home"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"),
    )
    sent = sent.where("below or tile >= home").withColumn("role", F.when(F.col("below") | (F.col("tile") > F.col("home")), 1).otherwise(0))
    met = sent.withColumnRenamed("id", "doc").join(maps, F.col("doc") == F.col("id")).select(
        "shingle", "to", "tile", "role", "doc", "group", "size", "bitmap"
    )

    def run(batches):
        block = None
        for batch in batches:
            found = []
            for shingle, band, tile, role, doc, group, size, bitmap in zip(*(c.to_pylist() for c in batch.columns)):
                if block is None or block[0] != (shingle, band, tile):
                    # Every set here has at least this many elements, so every map folds to their width.
                    least = 0.999 * (100 / THRESHOLD) ** (band - 1)
                    block, held = ((shingle, band, tile), _width(least) // 8), _Held()
                bits = _folded(bitmap, block[1])
                partners = held.possible(group, size, bits)
                found += [(min(doc, x), max(doc, x)) for x in (partners if every else partners[:1])]
                if role == 0:
                    held.add(doc, group, size, bits)
            yield arrow_batch(["a", "b"], ["long", "long"], zip(*set(found)) if found else [[], []])

    return met.repartition("shingle", "to", "tile").sortWithinPartitions("shingle", "to", "tile", "role").mapInArrow(
        run, "a long, b long"
    )


class _Held:
    """The documents of a tile: ids, groups, sizes and folded bit maps, in growing arrays."""

    def __init__(self):
        self.n, self.rows, self.bits = 0, np.zeros((8, 3), np.int64), None

    def add(self, doc: int, group: int, size: int, bits: np.ndarray) -> None:
        if self.bits is None:
            self.bits = np.zeros((8, len(bits)), np.uint8)
        if self.n == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)])
        self.rows[self.n], self.bits[self.n] = (doc, group, size), bits
        self.n += 1

    def possible(self, group: int, size: int, bits: np.ndarray) -> list[int]:
        """Held documents of other groups that could be similar enough, the likeliest first."""
        if not self.n:
            return []
        docs, groups, sizes = self.rows[: self.n].T
        both = sizes + size
        near = np.flatnonzero((groups != group) & (100 * np.minimum(sizes, size) >= THRESHOLD * np.maximum(sizes, size)))
        if not len(near):
            return []
        apart = np.bitwise_count(self.bits[near] ^ bits).sum(axis=1, dtype=np.int64)
        allowed = np.flatnonzero((100 + THRESHOLD) * ((both[near] - apart) // 2) >= THRESHOLD * both[near])
        order = np.argsort(apart[allowed] / both[near][allowed], kind="stable")
        return docs[near[allowed[order]]].tolist()


def _linked(pairs: DataFrame, rows: DataFrame, levels: Broadcast) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""

    def measure(batches):
        for part in chunks(batches):
            sets = [s.tobytes() for s in _shingles(part.column(1), levels.value)]
            yield arrow_batch(["id", "shingles"], ["long", "binary"], [part.column(0), sets])

    def run(batches):
        centre = None
        for batch in batches:
            found = []
            for a, role, other, shingles in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if role == 0:
                    centre = shingles
                elif _similar(centre, shingles):
                    found.append((a, other))
            yield arrow_batch(["a", "b"], ["long", "long"], zip(*found) if found else [[], []])

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared_documents")
    sets = stored(
        rows.join(wanted, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(measure, "id long, shingles binary"),
        "shingle_sets",
    )
    return tiles(pairs, sets, TILE_ROWS).mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A document's set holds its distinct shingles of SIZE words (A-Z in lower case); with fewer words
    the whole sequence is its one shingle. Documents whose sets have a Jaccard similarity of at least
    0.8 are linked; ``component_id`` is the smallest doc_id reachable by links, the document's own
    without any. A null or empty text has an empty set and no links. Repeated rows are copies. The
    result is the groups, not every link: documents known to be in one group are not compared.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    levels = spark.sparkContext.broadcast(_commonness(rows))
    names = ["doc_id", "n_shingles", "copy", "prefix", "bitmap"]

    def sign(batches):
        for part in chunks(batches):
            sizes, copies, prefixes, bitmaps = [], [], [], []
            for shingles in _shingles(part.column(1), levels.value):
                n = len(shingles)
                sizes.append(n)
                copies.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None)
                prefixes.append(shingles[: n - -(-THRESHOLD * n // 100) + 1].view(np.int64) if n else [])
                bitmaps.append(_bitmap(shingles) if n else None)
            yield arrow_batch(names, ["long", "long", "binary", "array<long>", "binary"],
                              [part.column(0), sizes, copies, prefixes, bitmaps])

    signed = stored(rows.mapInArrow(sign, "doc_id long, n_shingles long, copy binary, prefix array<long>, bitmap binary"), "shingle_prefixes")
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("copy").agg(F.min("doc_id").alias("first")), "shingle_classes"
    ).withColumnRenamed("copy", "class")

    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / THRESHOLD)).cast("int")
    maps = signed.where("n_shingles > 0").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bitmap")
    holders = signed.join(classes, F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"]).select(
        F.explode("prefix").alias("shingle"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), band.alias("band")
    )
    alike = Window.partitionBy("shingle")
    shared = stored(
        holders.withColumn("holders", F.count("*").over(alike)).where("holders > 1")
        .withColumn("first", F.min("id").over(Window.partitionBy("shingle", "band"))).drop("holders"),
        "shared_shingles",
    )

    tried = stored(shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "tile_pairs")
    links = stored(_linked(stored(_possible(tried, maps), "possible_links"), rows, levels), "document_links")
    # Documents that their tile's first one left out: each tries one more partner, then all that are left.
    for every in (False, True):
        groups = connected(links)
        grouped = shared.join(groups, F.col("id") == F.col("node"), "left").select(
            "shingle", "id", "band", F.coalesce("component", "id").alias("group")
        )
        open_ = stored(
            grouped.withColumn("low", F.min("group").over(alike)).withColumn("high", F.max("group").over(alike))
            .where("low <> high").drop("low", "high"), "open_shingles",
        )
        met = _meeting(open_, maps, every).distinct().join(tried, ["a", "b"], "left_anti")
        others = stored(met, "possible_links")
        links = links.union(stored(_linked(others, rows, levels), "document_links"))
        tried = tried.union(others)
    groups = connected(links)

    labelled = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "class", F.coalesce("component", "first").alias("component")
    )
    return signed.select("doc_id", "n_shingles", "copy").join(labelled, F.col("copy") == F.col("class"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(read_documents(spark, root))
