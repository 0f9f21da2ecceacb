"""Licence texts in documents, by matching statistics over a suffix automaton.

The automaton holds every run of words of all licence templates together.  As a
document streams through it, it tells at each word how long a run that ends there
stands in some template.  Long runs are chained, in order and with small gaps, into
the span of a template that they cover.

A notice of one line is too short for that: it shares most of its words with the notices of
other licences.  What names the licence there, such as "CC BY-NC 4.0", must stand whole.  An
automaton of such references tells where one ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.words import NOT_ALPHANUMERIC, slices, word_hashes

#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Public licence notices, by label.
TEMPLATES = {
    "mit-terms": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "gpl-3.0-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "bsd-terms": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "mpl-2.0-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "isc-terms": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "zlib-terms": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        must not be misrepresented; you must not claim that you wrote the original software.""",
    "unlicense-terms": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

#: Short references to licences, and their labels; those of Creative Commons are added below.
REFERENCES = {
    "Apache License, Version 2.0": "apache-2.0-reference",
    "GNU General Public License, version 2": "gpl-2.0-reference",
    "GNU General Public License, version 3": "gpl-3.0-reference",
    "GNU Lesser General Public License": "lgpl-reference",
    "GNU Affero General Public License": "agpl-reference",
    "Mozilla Public License 2.0": "mpl-2.0-reference",
    "Mozilla Public License, v. 2.0": "mpl-2.0-reference",
    "Mozilla Public License, version 2.0": "mpl-2.0-reference",
    "BSD 2-Clause": "bsd-2-clause-reference",
    "2-Clause BSD": "bsd-2-clause-reference",
    "BSD 3-Clause": "bsd-3-clause-reference",
    "3-Clause BSD": "bsd-3-clause-reference",
    "CC0 1.0": "cc0-1.0-reference",
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """References to the Creative Commons licences by code, link and name, with and without a version."""
    commercial = {"": [""], "-nc": ["NonCommercial", "Non Commercial"]}
    changes = {"": [""], "-sa": ["ShareAlike", "Share Alike"], "-nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"]}
    for (nc, nc_names), (change, change_names), version in product(commercial.items(), changes.items(), ("", "1.0", "2.0", "2.5", "3.0", "4.0")):
        code = f"by{nc}{change}"
        label = f"cc-{code}-{version}-reference" if version else f"cc-{code}-reference"
        if version or code != "by":  # "cc by" alone also stands in letters
            yield f"CC {code} {version}", label
        yield f"creativecommons.org/licenses/{code}/{version}", label
        for names in product(nc_names, change_names):
            yield f"Creative Commons Attribution {' '.join(names)} {version}", label


REFERENCES.update(_creative_commons())

#: Shorter runs say little; so many words may lie between runs of one span; a span covers this share of its template.
LEAST_RUN, MOST_GAP, LEAST_COVERED = 4, 8, 0.4


def _hashed(text: str) -> list[int]:
    return word_hashes(pa.array([text]), NOT_ALPHANUMERIC)[0].tolist()


class Automaton:
    """Suffix automaton of several token lists, with the places where each state's runs end."""

    def __init__(self, templates: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, tokens in enumerate(templates):
            last = 0
            for place, token in enumerate(tokens):
                last = self._extend(last, token)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        #: States whose longest run is a whole template, and its number.
        self.complete = {state: number for state, ends in enumerate(self.ends) for number, place in ends
                         if self.length[state] == place + 1 == len(templates[number])}

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, token: int) -> int:
        """The state that `token` leads to from `before`, holding only runs that extend those of `before`."""
        after = self.next[before][token]
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._state(self.length[before] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while before >= 0 and self.next[before].get(token) == after:
            self.next[before][token] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, before = self._state(self.length[last] + 1, 0, {}), last
        while before >= 0 and token not in self.next[before]:
            self.next[before][token] = new
            before = self.link[before]
        if before >= 0:
            self.link[new] = self._split(before, token)
        return new

    def statistics(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """The longest run that ends at each token and stands in a template: (state, length)."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = (self.next[state][token], length + 1) if token in self.next[state] else (0, 0)
            yield state, length

    def runs(self, tokens: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """Runs of at least `least` tokens that no template continues: (state, end, length)."""
        found = [*self.statistics(tokens), (0, 0)]
        for at, ((state, length), (_, following)) in enumerate(pairwise(found)):
            if length >= least and following <= length:
                yield state, at, length

    def whole(self, tokens: list[int]) -> dict[int, tuple[int, int]]:
        """Templates that stand whole in the tokens: first token to last token and number, the longest of each first one."""
        found: dict[int, tuple[int, int]] = {}
        for at, (state, length) in enumerate(self.statistics(tokens)):
            while state:
                if length == self.length[state] and state in self.complete:
                    found[at - length + 1] = at, self.complete[state]
                state = self.link[state]
                length = self.length[state]
        return found


def _known_runs(words: np.ndarray, known: np.ndarray, owner: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """First and last place, exclusive, of each run of at least `least` known words in one text."""
    where = np.flatnonzero(known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words)
    apart = np.flatnonzero((np.diff(where) > 1) | (np.diff(owner[where]) > 0)) + 1
    edges = np.concatenate([[0], apart, [len(where)]])
    for a in np.flatnonzero(np.diff(edges) >= least):
        yield int(where[edges[a]]), int(where[edges[a + 1] - 1]) + 1


def _vocabulary(templates: list[list[int]]) -> np.ndarray:
    return np.unique(np.concatenate([np.array(x, dtype=np.uint64) for x in templates]))


@cache
def _references() -> tuple[Automaton, np.ndarray, list[str], int]:
    """The automaton of all references, their words, their labels and the size of the shortest."""
    labels = {tuple(_hashed(x)): label for x, label in REFERENCES.items()}
    templates = [list(x) for x in labels]
    return Automaton(templates), _vocabulary(templates), list(labels.values()), min(map(len, templates))


def _referred(words: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> dict[int, list[tuple[str, float, int, int]]]:
    """Spans of the references in each text; where several begin at one word, the longest counts."""
    automaton, known, labels, least = _references()
    found: dict[int, list[tuple[str, float, int, int]]] = {}
    for start, stop in _known_runs(words, known, owner, least):
        own = int(owner[start])
        before = start - int(bounds[own])
        for first, (last, number) in sorted(automaton.whole(words[start:stop].tolist()).items()):
            found.setdefault(own, []).append((labels[number], 1.0, before + first, before + last))
    return found


@cache
def _prepared() -> tuple[Automaton, np.ndarray, list[int], list[tuple[np.ndarray, str]]]:
    templates = [_hashed(x) for x in TEMPLATES.values()]
    phrases = [(np.array(_hashed(x), dtype=np.uint64), label) for x, label in PHRASES.items()]
    return Automaton(templates), _vocabulary(templates), list(map(len, templates)), phrases


def _spans(runs: list[tuple[int, int, int]], automaton: Automaton, sizes: list[int]) -> list[tuple[str, float, int, int]]:
    """Chain runs (state, end, length) into template spans: label, share covered, first and last word."""
    chains: dict[int, list[list[int]]] = {}
    for state, end, length in sorted(runs, key=lambda x: x[1]):
        for number, place in sorted(automaton.ends[state]):
            start, own = end - length + 1, place - length + 1
            for chain in chains.setdefault(number, []):
                skipped, missed = start - chain[1] - 1, own - chain[2] - 1
                if -length < min(skipped, missed) and max(skipped, missed) <= MOST_GAP:
                    chain[1:] = end, place, chain[3] + length + min(0, skipped, missed)
                    break
            else:
                chains[number].append([start, end, place, length])
    names = list(TEMPLATES)
    return [(names[number], min(1.0, covered / sizes[number]), start, end) for number, found in chains.items()
            for start, end, _, covered in found if covered >= LEAST_COVERED * sizes[number]]


OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                 ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("spans", pa.list_(pa.struct(
                     [("label", pa.string()), ("covered", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])))])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton, known, sizes, phrases = _prepared()
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            words, bounds = word_hashes(part["text"], NOT_ALPHANUMERIC)
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            named: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0])
                for k in range(1, len(phrase)):
                    at = at[words[at + k] == phrase[k]]
                for x in at[owner[at] == owner[at + len(phrase) - 1]].tolist():
                    named.setdefault(int(owner[x]), []).append((x - int(bounds[owner[x]]), label))
            runs: dict[int, list[tuple[int, int, int]]] = {}
            for first, last in _known_runs(words, known, owner, LEAST_RUN):
                own = int(owner[first])
                for state, end, length in automaton.runs(words[first:last].tolist(), LEAST_RUN):
                    runs.setdefault(own, []).append((state, first - int(bounds[own]) + end, length))
            referred = _referred(words, bounds, owner)
            rows = []
            for i, (doc_id, n) in enumerate(zip(part["doc_id"].to_pylist(), np.diff(bounds).tolist(), strict=True)):
                places = named.get(i, [])
                spans = (_spans(runs[i], automaton, sizes) if i in runs else []) + referred.get(i, [])
                rows.append({"doc_id": doc_id, "n_words": n, "n_base": len(places), "first_word": min(places)[0] if places else None,
                             "last_word": max(places)[0] if places else None, "base_labels": sorted({x for _, x in places}),
                             "spans": [dict(zip(("label", "covered", "first", "last"), x, strict=True)) for x in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=OUT)


def license_scan(documents: DataFrame) -> DataFrame:
    """Licences that each document names or quotes.

    Returns one row per row of `documents`: doc_id, n_words, n_base (places of licence names),
    first_word and last_word (their smallest and largest first word, from 0), base_labels, labels (with
    those of spans), both sorted, score (the largest share of a template covered, one for a short reference, 0.5 at least
    if a licence is named) and spans (label, covered, first and last word).  Null and empty texts have
    no words and no labels.
    """
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                  "spans array<struct<label: string, covered: double, first: long, last: long>>")
    labels = F.array_sort(F.array_union("base_labels", F.transform("spans", lambda x: x["label"])))
    best = F.coalesce(F.array_max(F.transform("spans", lambda x: x["covered"])), F.lit(0.0))
    score = F.greatest(best, F.when(F.col("n_base") > 0, 0.5).otherwise(0.0))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), score.alias("score"), "spans")
