"""Search, harmonic packing and whitening against brute force. All texts and vectors are invented."""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tremolo.llm import harmonic, search, whitening

WORDS = "ash birch cedar dogwood elm fir gum hazel ivy juniper kapok larch maple nutmeg oak pine Rowan é".split()


def some_text(rng: random.Random, n: int) -> str:
    return rng.choice([" ", "\n", "-", " \t "]).join(rng.choice(WORDS) + str(rng.randrange(3) or "") for _ in range(n))


def plain_search(docs, items, top):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
             for i, (_, t) in enumerate(docs)}
    words = {i: Counter(w) for i, w in words.items() if w}
    n, total = len(words), sum(sum(w.values()) for w in words.values())
    frequency = Counter(t for w in words.values() for t in w)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower()))
    out = []
    for item, terms in asked.items():
        found = []
        for i, held in words.items():
            m = 50 + 50 * sum(held.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m))
                for t in terms
            )
            if score > 0:
                found.append((-score, math.inf if docs[i][0] is None else docs[i][0]))
        out += [(item, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(found)[:top], 1)]
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize("block", [500, 4])
def test_search_equals_plain_search(spark, documents, block):
    rng = random.Random(3)
    docs = [(i, some_text(rng, rng.randrange(1, 60))) for i in range(150)]
    docs += [(7, docs[7][1]), (200, None), (201, ""), (202, " .-"), (None, "oak oak ivy"), (203, some_text(rng, 30_000))]
    items = [(i, some_text(rng, 6) + " unseen") for i in range(12)] + [(3, "pine"), (20, None), (None, "oak"), (21, "?")]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as score", "2 as item")
    got = search.search_documents(documents(docs).repartition(5), table, top=10, block=block)
    assert in_order(map(tuple, got.collect())) == in_order(plain_search(docs, items, 10))


def test_search_in_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "oak")], "item_id long, text string")
    assert search.search_documents(documents([]), items).count() == 0
    assert search.search_documents(documents([(1, "oak")]), items.limit(0)).count() == 0


def test_shared_sums_add_up_and_save_work():
    rng = random.Random(1)
    items = [set(rng.sample(range(30), rng.randrange(1, 15))) for _ in range(40)]
    shared, wholes = search.share_sums(items, 30)

    def terms(part):
        return [part] if part < 30 else [t for p in shared[part - 30] for t in terms(p)]

    assert [sorted(t for p in parts for t in terms(p)) for parts in wholes] == [sorted(i) for i in items]
    assert sum(map(len, shared + wholes)) < sum(map(len, items))


def test_packed_pieces_rebuild_all_documents(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], harmonic.VOCABULARY)
    tokenizer, rng = Tokenizer.from_file(path), random.Random(4)
    texts = {i: some_text(rng, rng.randrange(1, 900)) for i in range(10, 90)}
    texts |= {
        1: None, 2: "", 4: " \n\t 　\x1c ", 5: "é ́a <|endoftext|>x Σ ΑΣ It's,it's", 6: "好" * 30_000,
        7: " " * 2_000_000 + "oak", 8: "x" * 100_000, 9: some_text(rng, 60_000),
    }
    rows = harmonic.pack_by_class(documents(list(texts.items())).repartition(3), path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc, found in pieces.items():
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        end = 0
        for r in sorted(found, key=lambda r: r["start"]):
            assert r["start"] == end and r["doc_tokens"] == len(ids) // 4
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * end])
        assert end == len(ids) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_words_encoded_together_equal_the_tokenizer():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], harmonic.VOCABULARY), random.Random(7)
    tokenizer = Tokenizer.from_file(path)
    latin = [chr(c) for c in [*range(33, 127), *range(0xC0, 0x180)]]
    kinds = latin, [c for c in latin if c.isalpha()], "ab'stremlvd!?", "aaa.'-é"
    words = ["".join(rng.choices(rng.choice(kinds), k=rng.randint(1, 14))) for _ in range(5000)]
    with open(path, encoding="utf-8") as file:
        found = harmonic.latin_encoder(json.load(file))(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_classes_fill_their_sequences():
    rng = np.random.default_rng(5)
    documents = rng.integers(1, 3000, 20_000)
    lengths = np.array([n for d in documents for n in harmonic.cut_lengths(int(d))])
    sequence, offset, count = harmonic.fill_classes(lengths)
    assert len(lengths) < 2 * len(documents) and lengths.sum() > 0.98 * 4096 * count
    assert np.bincount(sequence, lengths).max() <= 4096 and set(sequence) == set(range(count))


def test_harmonic_packing_of_an_empty_table(documents):
    assert harmonic.pack_by_class(documents([]), os.path.join(os.environ["TOKENIZER_DIR"], harmonic.VOCABULARY)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n string, component int"


@pytest.mark.parametrize("size", [0.2, 1e9])
def test_whitening_equals_plain_covariance(spark, size):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * size + size).astype(np.float32)
    rows = [(i, v.tolist(), "x", 9) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (None, x[0].tolist())]
    rows += [rows[5]] * 40 + [(i, v, None, None) for i, v in odd]
    got = whitening.whiten_embeddings(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    assert len(got) == 4 * 341
    whole = np.floor(256 * x.astype(float)).astype(np.int64).astype(object)
    distinct = np.array(sorted(set(map(tuple, whole))), object)
    n, sums = len(distinct), distinct.sum(0)
    centred = (distinct * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in got:
        i = r["vec_id"] or 0
        deviation = int(((whole[i] * n - sums) ** 2).sum())
        assert r["n"] == n and r["deviation"] == (deviation if deviation < 1 << 63 else None)
        k = -r["component"]
        white = ((whole[i] * n - sums).astype(float) / n) @ axes[:, k] / math.sqrt(values[k])
        assert abs(abs(r["whitened"]) - abs(white)) < 1e-8
        assert math.isclose(r["explained"], values[k] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, [])]
    got = whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == 6 and all(r["whitened"] is not None for r in got if r["component"] == 1)
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = whitening.whiten_embeddings(same).collect()
    assert len(got) == 4 and {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in got} == {(1, 0, None, 0.0)}
    assert whitening.whiten_embeddings(same.limit(0)).count() == 0
