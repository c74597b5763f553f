"""Exact removal of byte strings that an earlier document has, by merging sorted suffix runs.

Any window of LENGTH bytes holds a sample place: the KMER bytes with the smallest hash in it. Equal
windows have it at the same offset, so comparing the suffixes that begin at sample places, with the
few bytes before them, decides every window.

1. Texts are dealt to blocks by content. Sample hashes are grouped over all blocks; only those of two or
   more different texts matter.
2. Each block sorts its suffixes at shared samples and sends them as front-coded runs: every suffix once,
   without the prefix that it shares with the one before, and with the smallest doc_id that has it. So a
   string in every document costs one entry for each block.
3. For each bucket of samples, a loser tree merges the runs. It carries common prefix lengths along,
   so known prefixes are never compared again. Suffixes of one sample come out together.
4. The smallest doc_id of each suffix goes back to the blocks, which delete what an earlier document has.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, chunks, read_documents, text_bytes
from tremolo.llm.words import mix
from tremolo.session import ship_package

LENGTH = 50
KMER = 20
#: Text bytes in a block, on average.
BLOCK_BYTES = 8 << 20
#: Text bytes sampled together; each bucket gets one row from them, so fewer bytes mean more and smaller rows.
SAMPLED_BYTES = 4 << 20

_PLACE = np.uint64((1 << 30) - 1)
_ODD = 0x9E3779B97F4A7C15


def _kmer_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the KMER bytes from each place on, by joining hashes of 1, 2, 4, 8 and 16 bytes."""
    part, size, done = data.astype(np.uint64) + np.uint64(1), 1, 0
    out = np.zeros(len(data) + 1, np.uint64)
    while done < KMER:
        factor = np.uint64(pow(_ODD, size, 1 << 64))
        if KMER & size:
            n = len(part) - done
            out = out[:n] * factor + part[done:]
            done += size
        part = part[:-size] * factor + part[size:]
        size *= 2
    return mix(out)


def sampled_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one sample place: (first window, last window, place, hash, text)."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hashes = _kmer_hashes(data)
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)  # ties: leftmost
    width, windows = 1, LENGTH - KMER + 1
    while 2 * width <= windows:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < windows:
        least = np.minimum(least[: n], least[windows - width :][:n])
    place = (least[:n] & _PLACE).astype(np.int64)
    edge = np.zeros(n + 1, np.int64)
    begins, ends = offsets[:-1], np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    np.add.at(edge, np.minimum(begins, n), 1)
    np.add.at(edge, np.minimum(ends, n), -1)
    inside = np.cumsum(edge[:n]) > 0
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, stop, place[first], hashes[place[first]], np.searchsorted(offsets, first, "right") - 1


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, rest lengths and rests of sorted byte strings (each under 256 bytes)."""
    shared, rests, last = bytearray(), [], b""
    for s in suffixes:
        n = common_prefix(last, s, 0)
        shared.append(n)
        rests.append(s[n:])
        last = s
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def front_decode(shared: bytes, lengths: bytes, rests: bytes):
    """(shared prefix length, string) of each string of a front-coded run."""
    last, at = b"", 0
    for n, length in zip(shared, lengths):
        last = last[:n] + rests[at : at + length]
        at += length
        yield n, last


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    most = min(len(a), len(b))
    while known < most and a[known : known + 8] == b[known : known + 8]:
        known += 8
    known = min(known, most)
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list):
    """Merge sorted runs of (shared prefix length, string): (shared with the one before, string, run).

    A tournament tree keeps, at each inner node, the loser and the length of the prefix it shares with
    the winner that passed. Of two strings that follow the last output, the one that shares more
    with it is smaller; only equal lengths need a comparison, and only from there on.
    """
    size = 1
    while size < max(1, len(runs)):
        size *= 2
    iters = [iter(r) for r in runs]
    heads: list[bytes | None] = [None] * size
    tree: list[tuple[int, int] | None] = [None] * size  # (run, shared)

    def play(run: int, shared: int) -> tuple[int, int] | None:
        node = (run + size) // 2
        while node:
            other = tree[node]
            if other is None:
                tree[node] = run, shared
                return None
            rival, common = other
            if heads[rival] is not None:
                if heads[run] is None or common > shared:
                    tree[node], run, shared = (run, shared), rival, common
                elif common == shared:
                    one, two = heads[run], heads[rival]
                    both = common_prefix(one, two, shared)
                    if two[both:] < one[both:]:
                        tree[node], run, shared = (run, both), rival, common
                    else:
                        tree[node] = rival, both
            node //= 2
        return run, shared

    winner = None
    for run in range(size):
        if run < len(runs):
            heads[run] = next(iters[run], (0, None))[1]
        winner = play(run, 0)
    while winner and heads[winner[0]] is not None:
        run, shared = winner
        yield shared, heads[run], run
        common, heads[run] = next(iters[run], (0, None))
        winner = play(run, common)


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(16)


def _pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _split(values: np.ndarray, parts: np.ndarray):
    """(part, positions) for each part that occurs."""
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            yield int(parts[rows[0]]), values[rows]


def _shared_samples(texts: DataFrame, parts: int) -> DataFrame:
    """(block, samples): sample hashes of each block that other blocks have as well."""

    def sample(batches):
        for part in chunks(batches, size=SAMPLED_BYTES):
            data, offsets = text_bytes(part.column("text"))
            *_, hashes, owner = sampled_runs(data, offsets)
            keys = _key(hashes)
            blocks, buckets = part.column("block").to_numpy()[owner], (keys % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((keys, blocks, buckets))
            keys, blocks, buckets = keys[order], blocks[order], buckets[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1]))[: len(keys)]
            keys, blocks, buckets, rows = keys[new], blocks[new], buckets[new], []
            for bucket, at in _split(np.arange(len(keys)), buckets):
                senders, counts = np.unique(blocks[at], return_counts=True)
                rows.append((bucket, senders.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), _pack(keys[at])))
            yield arrow_batch(["bucket", "blocks", "counts", "samples"], ["int", "binary", "binary", "binary"],
                              zip(*rows) if rows else [[]] * 4)

    def shared(table: pa.Table) -> pa.Table:
        _, senders, counts, samples = (c.to_pylist() for c in table.columns)
        keys = np.concatenate([_unpack(s) for s in samples])
        blocks = np.concatenate([np.repeat(np.frombuffer(i, np.int32), np.frombuffer(c, np.int32)) for i, c in zip(senders, counts)])
        order = np.argsort(keys, kind="stable")
        keys, blocks = keys[order], blocks[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        many = np.minimum.reduceat(blocks, begins) != np.maximum.reduceat(blocks, begins)
        chosen = np.repeat(many, np.diff(np.append(begins, len(keys))))
        rows = [(block, _pack(np.unique(k))) for block, k in _split(keys[chosen], blocks[chosen])]
        return pa.Table.from_batches([arrow_batch(["block", "samples"], ["int", "binary"], zip(*rows) if rows else [[], []])])

    return texts.mapInArrow(sample, "bucket int, blocks binary, counts binary, samples binary").groupBy("bucket").applyInArrow(
        shared, "block int, samples binary"
    )


_RUN = ["bucket", "block", "shared", "lengths", "rests", "lefts", "firsts", "repeats"]
_RUN_KINDS = ["int", "int"] + ["binary"] * 6
_VERDICT = ["block", "sample", "suffix", "earliest", "own"]
_VERDICT_KINDS = ["int", "long", "binary", "long", "binary"]


def _schema(names: list[str], kinds: list[str]) -> str:
    return ", ".join(f"{n} {k}" for n, k in zip(names, kinds))


def _earliest_copies(texts: pa.Table) -> dict[bytes, int]:
    """The smallest doc_id of each different text."""
    first: dict[bytes, int] = {}
    for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.binary()).to_pylist()):
        first[text] = min(doc, first.get(text, doc))
    return first


def _places(texts: list[bytes], wanted: np.ndarray, alone: bool = False):
    """(text number, first window, suffix, left side's length, sample) at each sample that is ``wanted``.

    Suffixes end where the windows of their sample end and go on with what lies before the sample.
    With ``alone``, samples that two of ``texts`` share are wanted as well.
    """
    parts, seen = [], 0
    for part in chunks(pa.table({"text": pa.array(texts, pa.binary())}).to_batches(), size=SAMPLED_BYTES):
        data, offsets = text_bytes(part.column(0))
        begins, lasts, places, hashes, owner = sampled_runs(data, offsets)
        parts.append((data, begins, lasts, places, _key(hashes), owner, offsets, seen))
        seen += part.num_rows
    if alone and parts:
        keys = np.concatenate([p[4] for p in parts])
        owners = np.concatenate([p[5] + p[7] for p in parts])
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        wanted = np.union1d(wanted, keys[1:][(keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])])
    if not len(wanted):
        return
    for data, begins, lasts, places, keys, owner, offsets, seen in parts:
        at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        kept, raw = np.flatnonzero(wanted[at] == keys), data.tobytes()
        starts = begins - offsets[owner]
        columns = (x[kept].tolist() for x in (begins, lasts, places, keys, owner + seen, starts))
        for begin, last, place, key, text, start in zip(*columns):
            yield text, start, raw[place : last + LENGTH] + raw[begin:place], place - begin, key


def _sorted_runs(texts: pa.Table, samples: pa.Table, parts: int) -> pa.Table:
    """The different suffixes of a block at shared samples, as one front-coded run for each bucket."""
    first = _earliest_copies(texts)
    docs = list(first.values())
    wanted = [_unpack(s) for s in samples.column("samples").to_pylist()]
    wanted = np.unique(np.concatenate(wanted)) if wanted else np.zeros(0, np.uint64)
    found: dict[int, dict[tuple[bytes, int], tuple[int, int]]] = {}
    for text, _, suffix, left, key in _places(list(first), wanted, alone=True):
        entries = found.setdefault(key % parts, {})
        earliest, n = entries.get((suffix, left), (docs[text], 0))
        entries[suffix, left] = min(earliest, docs[text]), n + 1
    rows, block = [], texts.column("block")[0].as_py() if texts.num_rows else None
    for bucket, entries in found.items():
        order = sorted(entries)
        rows.append((
            bucket, block, *front_code([s for s, _ in order]), bytes(left for _, left in order),
            np.array([entries[k][0] for k in order], np.int64).tobytes(), bytes(entries[k][1] > 1 for k in order),
        ))
    return pa.Table.from_batches([arrow_batch(_RUN, _RUN_KINDS, zip(*rows) if rows else [[]] * len(_RUN))])


def _digest(suffix: bytes, left: int) -> bytes:
    return hashlib.blake2b(suffix, digest_size=16, salt=left.to_bytes(2, "little")).digest()


def _verdicts(table: pa.Table) -> pa.Table:
    """Merge the runs of a bucket: for each block, the smallest doc_id of the suffixes that lose something."""
    runs, payloads, blocks = [], [], table.column("block").to_pylist()
    for row in table.select(_RUN[2:]).to_pylist():
        runs.append(front_decode(row["shared"], row["lengths"], row["rests"]))
        payloads.append(zip(row["lefts"], np.frombuffer(row["firsts"], np.int64).tolist(), row["repeats"]))
    out: list[tuple] = []
    group: dict[tuple[bytes, int], list[tuple[int, int, int]]] = {}
    for shared, suffix, run in merge_runs(runs):
        if shared < KMER and group:
            _decide(group, out)
            group = {}
        left, first, repeats = next(payloads[run])
        group.setdefault((suffix, left), []).append((blocks[run], first, repeats))
    _decide(group, out)
    blocks, begins, names, earliest, own = zip(*out) if out else [[]] * 5
    samples = _key(_kmer_hashes(np.frombuffer(b"".join(begins), np.uint8))[::KMER]) if out else np.zeros(0, np.uint64)
    return pa.Table.from_batches([
        arrow_batch(_VERDICT, _VERDICT_KINDS, [blocks, samples.astype(np.int64), names, earliest, own])
    ])


def _decide(group: dict[tuple[bytes, int], list[tuple[int, int, int]]], out: list[tuple]) -> None:
    """Verdicts on the suffixes around one sample: (block, sample, digest of the suffix, smallest doc_id, own).

    Documents after the first with the same suffix and left side lose all its windows. The first one
    loses those that other suffixes of the sample have in still earlier documents (``own``).
    """
    firsts = sorted((min(first for _, first, _ in senders), key) for key, senders in group.items())
    seen: dict[bytes, int] = {}
    for earliest, key in firsts:
        suffix, left = key
        size, own = len(suffix), []
        if len(firsts) > 1:
            whole = suffix[size - left :] + suffix[: size - left]
            own = [i for i in range(size - LENGTH + 1) if seen.setdefault(whole[i : i + LENGTH], earliest) < earliest]
        told = [block for block, first, repeats in group[key] if repeats or first > earliest or own]
        if told:
            name = _digest(suffix, left)
            out.extend((block, suffix[:KMER], name, earliest, bytes(own)) for block in told)


_KEPT = ["doc_id", "n_bytes", "kept", "starts", "stops"]
_KEPT_KINDS = ["long", "long", "binary", "array<long>", "array<long>"]


def _cut_block(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
    """The documents of a block without what earlier documents have."""
    first = _earliest_copies(texts)
    docs, spans = list(first.values()), [[] for _ in first]
    _, samples, names, earliest, own = (c.to_pylist() for c in verdicts.columns)
    told = dict(zip(names, zip(earliest, own)))
    for text, start, suffix, left, _ in _places(list(first), np.unique(np.array(samples, np.uint64))):
        verdict = told.get(_digest(suffix, left))
        if verdict and docs[text] > verdict[0]:
            spans[text].append((start, start + len(suffix)))
        elif verdict:
            spans[text].extend((start + i, start + i + LENGTH) for i in verdict[1])
    number, rows = {text: i for i, text in enumerate(first)}, []
    for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.binary()).to_pylist()):
        found = spans[number[text]] if doc == first[text] else [(0, len(text))]
        rows.append((doc, len(text), *_kept(text, sorted(found))))
    return pa.Table.from_batches([arrow_batch(_KEPT, _KEPT_KINDS, zip(*rows) if rows else [[]] * len(_KEPT))])


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[int], list[int]]:
    """The bytes outside ``spans`` (sorted), and where the maximal removed runs start and stop."""
    starts, stops = [], []
    for start, stop in spans:
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)
    return b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)])), starts, stops


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a LENGTH-byte string that an earlier document has.

    Texts are UTF-8 bytes; the earlier document is the one with the smaller doc_id, and strings are
    judged on the input. Returns doc_id, n_bytes, kept (the remaining bytes, binary, since a cut can fall
    within a character), and starts and stops of the removed runs. A null text counts as empty; rows with a
    null doc_id lose nothing and take nothing from others; rows that repeat a doc_id are one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    compared = (F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull()
    total = rows.where(compared).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(total // BLOCK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = rows.where(compared).withColumn("block", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int"))
    runs = blocks.groupBy("block").cogroup(_shared_samples(blocks, parts).groupBy("block")).applyInArrow(
        lambda left, right: _sorted_runs(left, right, parts), _schema(_RUN, _RUN_KINDS)
    )
    verdicts = runs.groupBy("bucket").applyInArrow(_verdicts, _schema(_VERDICT, _VERDICT_KINDS))
    # The texts lie in their blocks already; Spark reads the same shuffled files again.
    cut = blocks.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(_cut_block, _schema(_KEPT, _KEPT_KINDS))
    nothing = F.array().cast("array<long>")
    return cut.union(rows.where(~compared).select(
        "doc_id", F.octet_length("text").cast("long"), F.col("text").cast("binary"), nothing, nothing
    ))


def removal_summary(kept: DataFrame) -> DataFrame:
    """Per document of ``remove_repeated_strings``: bytes, removed bytes and runs, and a hash of the rest."""
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without byte strings of earlier ones."""
    return removal_summary(remove_repeated_strings(read_documents(spark, root)))
