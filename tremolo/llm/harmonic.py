"""Harmonic packing: token sequences filled by length class.

A piece belongs to class k if it fits k times into a sequence, but not k + 1 times. A sequence of
class k takes exactly k of its pieces, so filling needs no search, and every task packs the
documents that it reads without knowing of the others. Documents may be cut, so what would leave a
gap is cut to the next smaller reciprocal of the capacity and goes on as a shorter piece.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents
from tremolo.session import ship_package

CAPACITY = 4096
#: Token that ends each document.
END = 2
#: BPE vocabulary with word ends, lower case; no token crosses white space.
VOCABULARY = "word_bpe_49k.json"
#: Largest part of its place in a sequence that a piece may leave empty.
GAP = 1 / 16
#: Pieces that a task holds before it packs them.
PIECES = 200_000
#: Words whose ids a worker remembers from task to task, and the longest of them.
WORDS, WORD_CHARS = 500_000, 32

#: How the vocabulary splits a text into parts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of characters that no normalizing changes but for their case, and the parts of such words in lower case.
LATIN = re.compile("[!-~\u00c0-\u017f]+")
PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017f]+|[0-9]|[^\\na-z0-9\u00df-\u00f6\u00f8-\u017f]+")

COLUMNS = {
    "doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
    "sequence_id": "long", "offset": "long",
}


def latin_encoder(tokenizer: dict) -> Callable[[list[str]], list[bytes]] | None:
    """A function from words of LATIN characters to their token ids, or None if ``tokenizer`` splits in another way.

    ``tokenizer`` is the parsed content of a tokenizer file. A space stands for the end of a part:
    the vocabulary has each byte with a word end before all merges, so it joins the last byte first.
    """
    import tiktoken

    model, steps = tokenizer["model"], (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [])
    lower = {"type": "Lowercase"} in (tokenizer["normalizer"] or {}).get("normalizers", [])
    if not lower or {"Regex": SPLIT} not in [s.get("pattern") for s in steps] or model.get("end_of_word_suffix") != "</w>":
        return None
    # Byte-level vocabularies write bytes that do not print as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    added = {t["content"] for t in tokenizer["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
        for token, i in model["vocab"].items() if token not in added
    }
    fast = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
    line = ranks[b"\n"]

    def encode(words: list[str]) -> list[bytes]:
        ids = fast.encode_to_numpy(PART.sub(r"\g<0> ", "\n".join(words).lower()) + "\n").astype("<u4")
        ends, data = (4 * np.flatnonzero(ids == line)).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    return encode


@lru_cache(1)
def word_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers.

    ``vocabulary`` is the content of a tokenizer file whose tokens never cross white space. Texts
    are therefore encoded word by word, and frequent words only once. The tokenizer itself takes
    some 20 microseconds for a new word, so those of LATIN characters are encoded together.
    """
    from tokenizers import Tokenizer

    tokenizer, parsed, known = Tokenizer.from_str(vocabulary), json.loads(vocabulary), {}
    latin, added = latin_encoder(parsed), [t["content"] for t in parsed["added_tokens"]]

    def encode_text(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(known) > WORDS:
            known.clear()
        new = set(words).difference(known)
        if latin:
            plain = [w for w in new if LATIN.fullmatch(w) and not any(a in w for a in added)]
            known.update(zip(plain, latin(plain)))
        for word in new.difference(known):
            known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > WORD_CHARS:
                del known[word]
        return ids

    return encode_text


def cut_lengths(tokens: int, capacity: int = CAPACITY, gap: float = GAP) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then parts that fit a whole number of times."""
    out = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        times = capacity // left
        if times * left < capacity * (1 - gap):
            out.append(capacity // (times + 1))
        else:
            out.append(left)
        left -= out[-1]
    return out


def fill_classes(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences.

    The pieces that fill no sequence of their class, fewer than k in each, are laid together, the
    longest first.
    """
    times = capacity // lengths
    order = np.argsort(times, kind="stable")
    kinds, first, size = np.unique(times[order], return_index=True, return_counts=True)
    sequence, count, rest = np.empty(len(lengths), np.int64), 0, []
    for k, a, n in zip(kinds.tolist(), first.tolist(), size.tolist()):
        full = n // k
        sequence[order[a : a + full * k]] = count + np.arange(full * k) // k
        count += full
        if full * k < n:
            rest.append(order[a + full * k : a + n].tolist())
    while rest:
        room = capacity
        for waiting in rest:
            while waiting and lengths[waiting[-1]] <= room:
                room -= int(lengths[waiting[-1]])
                sequence[waiting.pop()] = count
        rest = [waiting for waiting in rest if waiting]
        count += 1
    order = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    offset = np.empty(len(lengths), np.int64)
    offset[order] = begins - begins[np.searchsorted(sequence[order], sequence[order])]
    return sequence, offset, count


def pack_by_class(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, gap: float = GAP) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a tokenizer file that the driver reads; workers get its content.
    Returns a row for each piece: doc_id, start (tokens of the document before it), length, ids_crc32,
    doc_tokens, sequence_id and offset. END follows the ids of each document. A null or empty text
    gives that one token; repeated rows are packed as often as they occur, rows without doc_id too.
    Very long texts are cut into full sequences. Only ``doc_id`` and ``text`` are read. Nothing is
    shuffled: each task fills its own sequences, and its last one may stay short.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))

    def packed(pieces: list[tuple], first: int):
        columns = [np.array(c) if i else c for i, c in enumerate(zip(*pieces))]
        sequence, offset, count = fill_classes(columns[2], capacity)
        return arrow_batch([*COLUMNS], [*COLUMNS.values()], [*columns, sequence + first, offset]), first + count

    def run(batches):
        encode, pieces = word_encoder(content.value), []
        following = TaskContext.get().partitionId() << 40
        for part in chunks(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encode(text or "") + END.to_bytes(4, "little")
                start, tokens = 0, len(ids) // 4
                for length in cut_lengths(tokens, capacity, gap):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    pieces.append((doc_id, start, length, crc, tokens))
                    start += length
            if len(pieces) >= PIECES:
                batch, following = packed(pieces, following)
                pieces = []
                yield batch
        if pieces:
            yield packed(pieces, following)[0]

    return rows.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in COLUMNS.items()))


def class_packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed; ``tokenizers`` is the folder of vocabularies (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_by_class(read_documents(spark, root), os.path.join(folder, VOCABULARY))
