"""Corpus operators against plain versions of what they count. All texts are random and made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tests.llm.test_operators import by_id, prose
from tremolo.llm import licenses, mixing, quality

PARTS = [
    "MIT", "license", "License", "apache", "general", "public", "General", "é", "x", " ", " ", " ", "-", "\n", "\t", "/", "the",
]


def texts(seed: int, parts: list[str], n: int, longest: int = 40) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(longest)))) for i in range(n)]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_license_phrases(documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rows = texts(1, PARTS, 3000)
    got = by_id(licenses.scan_licenses(documents(rows)))
    for doc, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        found = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        places = [i for i, _ in found]
        assert (got[doc]["n_words"], got[doc]["n_base"]) == (len(words), len(found))
        assert (got[doc]["first_word"], got[doc]["last_word"]) == ((min(places), max(places)) if found else (None, None))
        assert got[doc]["base_labels"] == ",".join(sorted({label for _, label in found}))


def test_quality_counts(documents):
    rows = texts(2, ["a", "b", "é", " ", " ", "\n", "\r", "#", "<", "\u00a0"], 3000, 90)
    got = by_id(quality.judge_quality(documents(rows)))
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_a_tiny_source_comes_near_its_target(documents):
    rows = [(i, prose(i, 1000), "a") for i in range(100)] + [(i, prose(i, 1000), "b") for i in range(100, 150)] + [(200, prose(9, 10), "c")]
    got = mixing.mix_sources(documents(rows)).collect()
    for source in "abc":
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= min(64, 0.1 * mine[0]["target"])


def test_lone_junk_is_judged_by_other_documents(documents):
    junk = " ".join(f"{w}###$$$" for w in prose(1, 60).split())
    rows = [(i, f"The {prose(i, 60 + i)}.", "a") for i in range(10, 90)] + [(1, junk, "a"), (2, junk, "alone"), (4, f"The {prose(5, 80)}.", "b")]
    got = by_id(quality.judge_quality(documents(rows)))
    assert [got[i]["kept"] for i in (1, 2, 4)] == [False, False, True] and all(got[i]["kept"] for i in range(10, 90))
