"""License scan: notices written as templates, compiled to automata over words.

A template is plain wording with two kinds of markup. ``[...]`` encloses optional wording (it
nests). ``<name:n>`` stands for up to ``n`` words of any kind, such as a copyright holder. All
other words are mandatory and must match exactly. Case (A-Z), punctuation and line breaks do not
count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tremolo.llm.common import per_text, read_documents

#: Short names of license families, found wherever their words stand consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_CC_TERMS = {
    "by": ("attribution",), "sa": ("sharealike", "share alike"), "nc": ("noncommercial", "non commercial"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivative works"),
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """Names, short names and addresses of the Creative Commons licenses in all versions."""
    for terms in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        label = "cc-" + terms.replace(" ", "-")
        names = [" ".join(x) for x in product(*(_CC_TERMS[t] for t in terms.split()))]
        yield from ((label, f"creative commons {name} license") for name in names)
        for version in ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0"):
            yield f"{label}-{version}", f"cc {terms} {version}"
            yield f"{label}-{version}", f"creativecommons org licenses {terms} {version}"
            yield from ((f"{label}-{version}", f"creative commons {name} [license] [version] {version}") for name in names)


_BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification are permitted
    provided that the following conditions are met [1] redistributions of source code must retain the above copyright
    notice this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the
    above copyright notice this list of conditions and the following disclaimer in the documentation and or other
    materials provided with the distribution"""
_BSD_DISCLAIMER = """this software is provided by <holder:12> as is [and any express or implied warranties including but
    not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no
    event shall <holder:12> be liable for any direct indirect incidental special exemplary or consequential damages
    including but not limited to procurement of substitute goods or services loss of use data or profits or business
    interruption however caused and on any theory of liability whether in contract strict liability or tort including
    negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of
    such damage]"""

def _versions(names: Sequence[str], versions: Sequence[str], label: str) -> Iterator[tuple[str, str]]:
    """Each name with each version, as in "gpl 3", "gpl version 3", "gpl v 3" and "gpl v3"."""
    for name, version in product(names, versions):
        yield f"{label}-{version}", f"{name} [v] [version] {version.removesuffix('.0') if 'gpl' in label else version}"
        yield f"{label}-{version}", f"{name} [version] v{version.removesuffix('.0') if 'gpl' in label else version}"


#: Identifiers of the SPDX license list that tags in source files use, in lower case.
SPDX = (
    "0bsd", "agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc0-1.0", "epl-1.0", "epl-2.0",
    "gpl-2.0", "gpl-3.0", "isc", "lgpl-2.0", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense", "zlib",
)


def _tags() -> Iterator[tuple[str, str]]:
    """SPDX tags, in which a license can follow others and "or" or "and"."""
    for label in SPDX:
        yield label, f"spdx license identifier {label}"
        yield from ((label, f"spdx license identifier <others:10> {word} {label}") for word in ("or", "and"))


#: Public license notices and texts: label, template.
NOTICES = (
    *_tags(),
    ("apache-2.0", "apache license [v] [version] 2.0"),
    ("apache-2.0", "apache 2.0 license"),
    ("apache-2.0", """each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free
        irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense
        and distribute the work and such derivative works in source or object form"""),
    *_versions(("gpl", *(f"{lead} general public license" for lead in ("gnu", "the", "under", "license"))), ("2.0", "3.0"), "gpl"),
    ("gpl-2.0", "gplv2"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", """the gnu general public license is intended to guarantee your freedom to share and change free software to
        make sure the software is free for all its users"""),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl", "affero general public license"),
    ("agpl-3.0", "affero general public license [as published by the free software foundation] [either] version 3"),
    *_versions(("agpl", "affero general public license"), ("3.0",), "agpl"),
    ("agpl-3.0", "agplv3"),
    ("agpl-3.0", """affero general public license is a free copyleft license for software and other kinds of works
        specifically designed to ensure cooperation with the community in the case of network server software"""),
    *_versions(("lesser general public license",), ("2.1", "3.0"), "lgpl"),
    ("lgpl-2.1", "lgplv2.1"),
    ("lgpl-3.0", "lgplv3"),
    ("mpl-2.0", "each individual or legal entity that creates contributes to the creation of or owns covered software"),
    *_versions(("eclipse public license", "epl"), ("1.0", "2.0"), "epl"),
    ("cc0-1.0", "cc0"),
    ("cc0-1.0", "creative commons zero"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1.0"),
    ("unlicense", "the unlicense"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "boost software license [version] 1.0"),
    ("zlib", """this software is provided as is without any express or implied warranty in no event will the
        <holder:8> be held liable for any damages arising from the use of this software"""),
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-2.0", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl", "lesser general public license"),
    ("lgpl", "library general public license"),
    ("lgpl-2.0", "gnu library general public license [as published by the free software foundation] [either] version 2"),
    ("lgpl-2.1", "gnu lesser general public license [as published by the free software foundation] [either] version 2.1"),
    ("lgpl-3.0", "gnu lesser general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl-2.1", "lgpl [v] [version] 2.1"),
    ("lgpl-3.0", "lgpl [v] [version] 3"),
    ("mpl-2.0", "mozilla public license [v] [version] 2.0"),
    ("mpl-2.0", "mpl [v] [version] 2.0"),
    *_creative_commons(),
    ("bsd", "bsd license"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-2-clause", "2 clause bsd"),
    ("bsd-3-clause", "3 clause bsd"),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"""{_BSD_CONDITIONS} [3] neither the name of <holder:12> nor the names of <whose:4> contributors may be
        used to endorse or promote products derived from this software without [specific] prior written permission
        [{_BSD_DISCLAIMER}]"""),
    ("bsd-3-clause", f"""{_BSD_CONDITIONS} [3] the name of <holder:12> may not be used to endorse or promote products derived
        from this software without [specific] prior written permission [{_BSD_DISCLAIMER}]"""),
    ("mit-text", """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [including the next paragraph] shall be
        included in all copies or substantial portions of the software the software is provided as is without
        warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and noninfringement in no event shall <holder:12> be liable for any claim
        damages or other liability whether in an action of contract tort or otherwise arising from out of or in
        connection with the software or the use or other dealings in the software"""),
    ("isc-text", """permission to use copy modify and or distribute this software for any purpose with or without
        fee is hereby granted provided that the above copyright notice and this permission notice appear in all
        copies"""),
)

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class TokenAutomaton:
    """All templates in one automaton; states are made deterministic as texts reach them."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.edges: list[dict[bytes | None, set[int]]] = []  # None: any word
        self.skips: list[set[int]] = []
        self.accepts: dict[int, int] = {}
        begins = []
        for k, (label, markup) in enumerate(templates):
            tokens = re.findall(r"\[|\]|<\w+:\d+>|[^\[\]<>]+", markup)
            start = self._state()
            begins.append(start)
            state, opened = start, []
            for token in tokens:
                if token == "[":
                    opened.append(state)
                elif token == "]":
                    if not opened:
                        raise ValueError(f"template {label}: ] without [")
                    self.skips[opened.pop()].add(state)
                elif token[0] == "<":
                    entry = [state]
                    for _ in range(int(token.rpartition(":")[2][:-1])):
                        state = self._step(state, None)
                        entry.append(state)
                    for s in entry[:-1]:
                        self.skips[s].add(state)
                else:
                    for word in words_of(token):
                        state = self._step(state, word)
            if opened:
                raise ValueError(f"template {label}: [ without ]")
            self.accepts[state] = k
        self.vocabulary = {w for e in self.edges for w in e if w is not None}
        self.sets: list[frozenset[int]] = []
        self.numbers: dict[frozenset[int], int] = {}
        self.moves: list[dict[bytes | None, int]] = []
        self.ends: list[list[int]] = []
        self.start = self._number(self._closed(begins))
        firsts = self.sets[self.start]
        if any(None in self.edges[s] for s in firsts) or self.ends[self.start]:
            raise ValueError("a template must begin with mandatory or optional wording and need a word")
        self.first_words = {w for s in firsts for w in self.edges[s]}

    def _state(self) -> int:
        self.edges.append({})
        self.skips.append(set())
        return len(self.edges) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        after = self._state()
        self.edges[state].setdefault(word, set()).add(after)
        return after

    def _closed(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - seen
            seen |= new
            todo += new
        return frozenset(seen)

    def _number(self, states: frozenset[int]) -> int:
        if states not in self.numbers:
            self.numbers[states] = len(self.sets)
            self.sets.append(states)
            self.moves.append({})
            self.ends.append([self.accepts[s] for s in states if s in self.accepts])
        return self.numbers[states]

    def _move(self, number: int, word: bytes) -> int:
        """State after one more word, -1 when no template goes on."""
        key = word if word in self.vocabulary else None
        after = self.moves[number].get(key)
        if after is None:
            reached = {t for s in self.sets[number] for w in {key, None} for t in self.edges[s].get(w, ())}
            after = self.moves[number][key] = self._number(self._closed(reached)) if reached else -1
        return after

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, str]]:
        """(start, end, label) of the longest match of each template at each word."""
        found = []
        firsts = self.first_words
        for i in [i for i, w in enumerate(words) if w in firsts]:
            state, longest = self.start, {}
            for j in range(i, len(words)):
                state = self._move(state, words[j])
                if state < 0:
                    break
                for k in self.ends[state]:
                    longest[k] = j + 1
            found += [(i, end, self.labels[k]) for k, end in longest.items()]
        return found


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Licenses named or quoted in every text.

    Returns doc_id, n_words, n_base (places of all phrases), first_word and last_word (smallest and
    largest start of a phrase, words from 0; null without one), base_labels, labels (those of
    notices too; distinct, sorted, comma-joined) and score (share of the words that matches cover:
    near 1 for a license file). A null or empty text has no words, empty labels and score 0.
    Repeated rows each give a row.
    """
    base, rest, box = tuple(phrases), tuple(notices), []

    def scan(text: str) -> tuple:
        if not box:
            box.extend([TokenAutomaton(base), TokenAutomaton(rest) if rest else None])
        words = words_of(text)
        named = box[0].matches(words)
        quoted = box[1].matches(words) if box[1] else []
        starts = [m[0] for m in named]
        labels = {m[2] for m in named}
        covered = reach = 0
        for start, end, _ in sorted(named + quoted):
            covered += max(0, end - max(start, reach))
            reach = max(reach, end)
        return (
            len(words), len(named), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(labels)), ",".join(sorted(labels | {m[2] for m in quoted})), covered / max(1, len(words)),
        )

    return per_text(docs, scan, {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    })


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return scan_licenses(read_documents(spark, root))
