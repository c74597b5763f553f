"""Corpus operators against brute force on small tables. All texts are invented for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from tremolo.llm import (
    fingerprints, jaccard, licenses, line_dedup, mixing, packing, quality, sharding, suffix_dedup,
)

WORDS = "ash birch cedar dogwood elm fir gum hazel ivy juniper kapok larch maple nutmeg oak pine rowan".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_rows() -> list[tuple]:
    base = prose(1, 90)
    return [
        (1, base), (2, base), (3, None), (4, ""), (5, " \n\t "), (6, base.replace("oak", "OAK") + " end"),
        (7, base[:300] + " " + prose(2, 60)), (8, prose(3, 3)), (9, prose(3, 3)), (10, prose(4, 4000)),
        (11, "é" * 60 + base[100:260]), (7, base[:300] + " " + prose(2, 60)), (12, prose(5, 40) + "\n" + base),
    ]


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_licenses_find_phrases_and_notices(documents):
    rows = [
        (1, "Released under the MIT License. The MIT-license!"), (2, "Apache License, version 2"), (3, None),
        (4, "Licensed under the Apache License, Version 2.0 (the License)"), (5, "mit é license"),
    ]
    got = by_id(licenses.scan_licenses(documents(rows)))
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (2, 3, 6, "mit")
    assert got[2]["labels"] == "apache" and got[4]["labels"] == "apache,apache-2.0" and got[4]["score"] == 1
    assert (got[3]["n_words"], got[3]["first_word"], got[3]["labels"]) == (0, None, "")
    assert got[5]["n_base"] == 0


def test_licenses_with_replaceable_wording(documents):
    conditions, disclaimer = licenses._BSD_CONDITIONS, licenses._BSD_DISCLAIMER.replace("[", "").replace("]", "")
    disclaimer = disclaimer.replace("<holder:12>", "the Example Authors and contributors")
    clause = """3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    texts = {
        "bsd-2-clause": re.sub(r"[][]", "", f"{conditions}. {disclaimer}"),
        "bsd-3-clause": re.sub(r"[][]", "", f"{conditions}. {clause} {disclaimer}"),
        "mpl-2.0": "subject to the terms of the Mozilla Public License, v. 2.0.",
        "gpl,lgpl,lgpl-2.1": "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
        "cc-by-sa-3.0": "Creative Commons Attribution-Share Alike 3.0 Unported",
        "cc-by-2.5": "https://creativecommons.org/licenses/by/2.5/",
        "cc-by-nc-4.0": "CC BY-NC 4.0",
    }
    got = by_id(licenses.scan_licenses(documents(list(enumerate(texts.values(), 10)))))
    assert [got[i]["labels"] for i in range(10, 10 + len(texts))] == list(texts)
    assert got[10]["score"] == got[11]["score"] == 1


def test_licenses_by_heading_tag_and_passage(documents):
    texts = [
        ("apache,apache-2.0", "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"),
        ("apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
         "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
         "sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
        ("gpl,gpl-3.0", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
        ("gpl,gpl-3.0", "License: General Public License v3"),
        ("gpl-3.0", "Licensed under GPLv3."), ("gpl-2.0", "GPL v2 only"),
        ("gpl,gpl-2.0", "the GNU General Public License is intended to guarantee your freedom to share and change free "
         "software--to make sure the software is free for all its users."),
        ("agpl,agpl-3.0,gpl", "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007"),
        ("gpl,lgpl,lgpl-3.0", "GNU Lesser General Public License v3"),
        ("mpl-2.0", "Mozilla Public License Version 2.0"),
        ("mpl-2.0", "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
        ("epl-2.0", "Eclipse Public License - v 2.0"), ("cc0-1.0", "CC0 1.0 Universal"),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("mit", "// SPDX-License-Identifier: MIT"), ("lgpl-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("gpl-2.0,mit", "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */"),
        ("", "the general public may license a version of 3 songs; mit, apache, spdx and eclipse are words"),
    ]
    got = by_id(licenses.scan_licenses(documents([(i, text) for i, (_, text) in enumerate(texts, 10)])))
    assert [got[i]["labels"] for i in range(10, 10 + len(texts))] == [labels for labels, _ in texts]


def test_template_markup():
    automaton = licenses.TokenAutomaton([("t", "grant [free of charge] to <who:2> now")])
    accepted = ["grant to now", "grant free of charge to all people now", "grant to x now"]
    refused = ["grant free to now", "grant to a b c now", "grant to"]
    assert all(automaton.matches(licenses.words_of(t)) for t in accepted)
    assert not any(automaton.matches(licenses.words_of(t)) for t in refused)


def test_repeated_strings_equal_brute_force(documents):
    rows = odd_rows()
    rows += [(100 + i, prose(100 + i, 8) + " " + "footer of every page " * 4 + str(i)) for i in range(300)]
    cut = suffix_dedup.remove_repeated_strings(documents(rows))
    got, parts = by_id(suffix_dedup.removal_summary(cut)), by_id(cut)
    seen = set()
    for doc, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (got[doc]["n_removed"], got[doc]["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest())
        runs = [m.span() for m in re.finditer(b"\1+", gone)]
        assert bytes(parts[doc]["kept"]) == kept and got[doc]["n_spans"] == len(runs)
        assert list(zip(parts[doc]["starts"], parts[doc]["stops"])) == runs


def test_merge_of_front_coded_runs():
    rng = random.Random(5)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(1, 9))) for _ in range(n)) for n in (7, 0, 20, 1, 13)]
    merged = list(suffix_dedup.merge_runs([suffix_dedup.front_decode(*suffix_dedup.front_code(r)) for r in runs]))
    assert [s for _, s, _ in merged] == sorted(itertools.chain(*runs))
    last = b""
    for shared, s, _ in merged:
        assert shared == len(os.path.commonprefix([last, s]))
        last = s


def test_quality_keeps_prose_and_rejects_junk(documents):
    rows = [(i, "The " + prose(i, 60 + i) + ".") for i in range(10, 90)]
    rows += [(1, " ".join(w + "$$$" for w in prose(1, 60).split())), (2, prose(2, 60).upper().replace(" ", "!! ")),
             (3, None), (4, "few words"), (5, "again and again " * 30)]
    got = by_id(quality.judge_quality(documents(rows)))
    assert all(got[i]["kept"] for i in range(10, 90))
    assert not any(got[i]["kept"] for i in range(1, 6))
    assert [got[i]["base_failed"] for i in range(1, 6)] == [False, False, True, True, True]
    assert got[5]["n_repeat_words"] == 90 and got[1]["n_symbols"] == 180


def test_patience_alignment_is_a_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        pairs = line_dedup.patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert line_dedup.patience([1, 2, 3], [1, 2, 3]) == [(0, 0), (1, 1), (2, 2)]


def test_line_dedup_deletes_from_the_later_document(documents):
    shared = [prose(i, 12) for i in range(3)]
    rows = [(1, "\n".join(["one", *shared])), (2, "\n".join(["two", *shared, "end"])), (3, None), (4, ""),
            (5, "\n".join(shared)), (6, prose(9, 30)), (7, "one")]
    got = by_id(line_dedup.delete_repeated_lines(documents(rows)))
    assert [got[i]["text"] for i in (2, 3, 4, 5, 7)] == ["two\nend", None, "", "", "one"]
    assert got[1]["text"] == rows[0][1] and got[2]["n_removed"] == 3 and got[6]["n_removed"] == 0


def test_line_dedup_finds_passages_in_any_order_and_number(documents):
    a, b, c = (prose(i, 12) for i in range(3))
    rows = [(1, "\n".join([a, "x", b, "y", c])), (2, "\n".join([c, "new", b, a, "own", b, b]))]
    assert by_id(line_dedup.delete_repeated_lines(documents(rows)))[2]["text"] == "new\nown"


def test_line_dedup_equals_brute_force_on_short_lines(documents):
    rng = random.Random(8)
    verse = [prose(i, 2) for i in range(40)]
    cuts = [[rng.randrange(36) for _ in range(4)] for _ in range(40)]
    rows = [(i, "\n".join(x for k in starts for x in verse[k : k + rng.randrange(1, 5)])) for i, starts in enumerate(cuts)]
    blocks, wanted = set(), {}
    for doc, text in rows:
        lines = text.split("\n")
        own = {(i, j): tuple(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
               if sum(map(len, lines[i:j])) >= line_dedup.MIN_BLOCK}
        gone = {k for (i, j), block in own.items() if block in blocks for k in range(i, j)}
        wanted[doc] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        blocks.update(own.values())
    got = by_id(line_dedup.delete_repeated_lines(documents(rows)))
    assert {d: r["text"] for d, r in got.items()} == wanted and sum(r["n_removed"] for r in got.values()) > 40


def test_apportionment_is_by_highest_quotients():
    rng = random.Random(2)
    for _ in range(100):
        votes = [rng.randrange(1, 1000) for _ in range(rng.randrange(1, 8))]
        seats, given = rng.randrange(60), [0] * len(votes)
        for _ in range(seats):
            i = max(range(len(votes)), key=lambda k: (votes[k] / (2 * given[k] + 1), -k))
            given[i] += 1
        assert mixing.apportion(votes, [10**9] * len(votes), seats) == given


def test_mix_meets_targets_and_limits(documents):
    rows = [(i, prose(i, 50), s) for i, s in enumerate(["a"] * 4 + ["b"] * 40 + ["c"] * 40 + [None] * 6)] + [(99, None, "a")]
    got = mixing.mix_sources(documents(rows)).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 2 * mixing.BLOCK
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(documents(rows)).collect()), key=str)
    docs = documents(rows)
    words = Counter()
    for r in mixing.apply_mix(docs, mixing.mix_sources(docs)).collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert all(words[r["doc_id"]] == r["taken"] for r in got)


def test_similar_documents_equal_brute_force(documents):
    rows = dict(odd_rows())
    for i in range(20, 60):  # near copies with a few words changed
        words = prose(7, 120).split()
        for k in random.Random(i).sample(range(120), i % 4):
            words[k] = f"new{i}"
        rows[i] = " ".join(words)
    sets = {}
    for doc, text in rows.items():
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = by_id(jaccard.similar_documents(documents(odd_rows() + [(d, t) for d, t in rows.items() if d >= 20])))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == {
        d: (len(s), component[d]) for d, s in sets.items()
    }


def test_fingerprints(documents):
    rows = dict(odd_rows())
    got = by_id(fingerprints.neighbour_fingerprints(documents(list(rows.items()))))
    ids = sorted(rows)
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        text, following = rows[doc] or "", rows[after] or ""
        changed = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[doc]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert (got[doc]["near_next"] == 1) == (text == following)
        assert 0 <= got[doc]["near_edited"] <= 1
    assert got[1]["fingerprint"] == got[2]["fingerprint"] != got[6]["fingerprint"]
    a, b = fingerprints.PrefixHashes("xxabcdey"), fingerprints.PrefixHashes("abcdz")
    assert a.common_extension(2, b, 0) == 4


def test_likeness_sees_what_lies_between_differences():
    words = prose(6, 600).split()
    changed = [*words[:3], "new", *words[4:300], "other", *words[301:-4], "last", *words[-3:]]
    one, two, far = (fingerprints.fingerprint(x) for x in (" ".join(words), " ".join(changed), prose(7, 600)))
    assert 0.85 < fingerprints.likeness(one, two) < 1 and fingerprints.likeness(one, far) < 0.1
    for text in ("", "a", "ab" * 900, "é" * 300):
        assert sum(int(x[8:], 16) for x in fingerprints._counted(fingerprints.fingerprint(text).split(":")[-1]).elements()) == len(text)


@pytest.mark.parametrize("limit", [300, 5000, 10**9])
def test_shards_fit_their_limit(documents, limit):
    rows = [(i, prose(i, i % 30)) for i in range(300)] + [(3, None), (3, "x" * 400), (3, "y" * 400)]
    got = sharding.shard_documents(documents(rows), limit).collect()
    size, docs = Counter(), {}
    for r in got:
        size[r["shard"]] += r["n_bytes"]
        docs.setdefault(r["shard"], set()).add(r["doc_id"])
    assert len(got) == len(rows)
    assert all(n <= limit or len(docs[s]) == 1 for s, n in size.items())
    assert all(a == b or not b.startswith(a) for a in size for b in size)
    for s in filter(None, size):  # every split was needed
        assert sum(n for t, n in size.items() if t.startswith(s[:-1])) > limit


def test_shards_split_texts_that_share_an_id(documents):
    rows = [(None if i % 2 else 7, f"{i} {prose(i, 20)}") for i in range(200)]
    got = sharding.shard_documents(documents(rows), 2000).collect()
    assert len(got) == len(rows) and max(r["shard_bytes"] for r in got) <= 2000


def test_packing_is_whole_and_gapless(documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = odd_rows()
    got = packing.pack_documents(documents(rows), vocabulary, 256).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 256
    tokenizer = tokenizers.Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    wanted = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert sum(r["length"] for r in got) == wanted and len(sequences) <= -(-wanted // 256) + 1


def test_added_tokens_have_the_ids_of_the_tokenizer(documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = tokenizers.Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    rows = [(1, "a <|endoftext|> b"), (2, "<|endoftext|><|endoftext|>\n"), (3, "plain <|endoftext |>")]
    rows += [(4, "x" + " " * 2_000_000 + "y"), (5, "1234567" * 20_000), (6, " \n" * 600_000)]
    got = by_id(packing.token_pieces(documents(rows), vocabulary, 1 << 30))
    for doc, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]
        assert (got[doc]["length"], got[doc]["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_fullest_combination():
    rng = random.Random(4)
    for _ in range(100):
        counts = Counter(rng.randrange(1, 30) for _ in range(8))
        room = rng.randrange(60)
        chosen = packing.fullest(counts, room)
        sums = {sum(c) for n in range(9) for c in itertools.combinations(sorted(counts.elements()), n)}
        assert not Counter(chosen) - counts and sum(chosen) == max(s for s in sums if s <= room)


def test_chunks_give_memory_back(monkeypatch):
    import pyarrow as pa

    from tremolo.llm.common import chunks

    class Pool:
        given_back = 0

        def release_unused(self):
            Pool.given_back += 1

    batches = [pa.RecordBatch.from_arrays([pa.array(["two words", None])], ["text"])] * 3
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert sum(piece.num_rows for piece in chunks(batches)) == 6
    assert Pool.given_back == 3
