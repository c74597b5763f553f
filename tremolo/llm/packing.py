"""Packing token sequences by minimum bin slack.

Documents become pieces of at most ``capacity`` tokens. Pieces of one length are alike to the
packer, so it works on how many pieces there are of each length, a table no longer than
``capacity``. It takes the longest piece left, finds by subset-sum dynamic programming over bitsets
the fullest combination that holds it, removes that combination as often as the counts allow, and
goes on. Pieces then take their places by number within their length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, stored
from tremolo.session import ship_package

CAPACITY = 2048
#: Token that ends each document.
END = 0
#: Byte-level BPE vocabulary: rank file, and the pattern that splits texts before merging.
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows numbered together within a length.
NUMBERED_ROWS = 50_000


def added_tokens(tokenizer: str) -> tuple[tuple[str, int], ...]:
    """Tokens that stand for a whole string, from the content of a tokenizer's JSON file."""
    return tuple((t["content"], t["id"]) for t in json.loads(tokenizer)["added_tokens"])


@lru_cache(1)
def load_encoder(ranks: bytes, added: tuple[tuple[str, int], ...], tokenizer: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; a worker keeps it from task to task.

    ``ranks`` is the content of a rank file (base64 token and rank on each line), ``tokenizer`` that of the
    same vocabulary's JSON file, read only for texts that need it.
    """
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(added))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its pattern gives up on about a million white-space characters in a row.
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids)

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces: doc_id, piece, start, length, ids_crc32.

    ``vocabulary`` is the path of a rank file that the driver reads, with the JSON file of the same
    name beside it; workers get their contents. Added tokens are recognised within texts. The ids of
    a text are followed by END. Longer ones are cut so that every piece but the first is full.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as ranks, open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as tokenizer:
        ranks, tokenizer = ranks.read(), tokenizer.read()
    contents = spark.sparkContext.broadcast((ranks, added_tokens(tokenizer), tokenizer))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))

    def run(batches):
        encode = load_encoder(*contents.value)
        for part in chunks(batches):
            out = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encode(text or "").astype("<u4").tobytes()
                ids += END.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield arrow_batch(["doc_id", "piece", "start", "length", "ids_crc32"], ["long", "int", "long", "long", "long"],
                              zip(*out) if out else [[]] * 5)

    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, with repeats, whose sum is the largest possible within ``room``.

    Bit s of ``reached`` says that some pieces sum to s. Longer lengths come first; the search ends
    as soon as the room can be filled.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        most, times = min(counts[length], room // length), 1
        while most > 0 and not reached >> room & 1:
            times = min(times, most)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            most -= times
            times *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def minimum_slack(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(times, lengths) of the bins that take all ``counts`` pieces, fullest combinations first."""
    left, bins = {k: n for k, n in counts.items() if n > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = Counter([longest, *fullest(left, capacity - longest)])
        left[longest] += 1
        times = min(left[x] // n for x, n in chosen.items())
        for x, n in chosen.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        bins.append((times, sorted(chosen.elements(), reverse=True)))
    return bins


def _places(bins: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, ranges of piece numbers and where they go."""
    out, used, sequence = [], Counter(), 0
    for times, lengths in bins:
        offset = 0
        for length, n in Counter(lengths).items():
            out.append((length, used[length], used[length] + n * times, times, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return out


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``capacity`` tokens as it can.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences have no gaps. A null text counts as empty and gives one piece, its end token. Repeated
    rows are packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity), "token_pieces")
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, pieces.count() // NUMBERED_ROWS)))
    pieces = pieces.withColumn("part", spread)
    groups = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col("length").alias("of_length"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"),
    )
    # One row for each length, at most ``capacity``.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        _places(minimum_slack(counts, capacity)),
        "in_length long, low long, high long, times long, sequence long, place long",
    )
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("number", number).join(
        groups, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part"))
    ).withColumn("number", F.col("number") + F.col("first"))
    within = F.col("number") - F.col("low")
    return numbered.join(
        F.broadcast(places),
        (F.col("length") == F.col("in_length")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")),
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + within % F.col("times")).alias("sequence_id"),
        (F.col("place") + F.floor(within / F.col("times")) * F.col("length")).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed; ``tokenizers`` is the folder of vocabularies (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, root), os.path.join(folder, VOCABULARY))
