"""Licence notices in documents, matched against licence wording.

The wording of all known notices forms one generalised suffix automaton over words.  A
document is streamed through it once: after each word the automaton knows the longest run
of words, ending there, that some notice contains.  Short phrases that settle a licence by
themselves are read off that run; long runs are chained in order into spans of a notice,
which count once they cover enough of its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.text import table, utf8_values, words

# A phrase that names its licence wherever it stands.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Published wording of common licence notices, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met: Redistributions of
        source code must retain the above copyright notice, this list of conditions and the
        following disclaimer""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the
        License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one
        at""",
    "unlicense": """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
        software""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International
        License""",
}

# Shortest run of a notice's words that joins a chain, most words skipped between two runs,
# and the share of a notice's words that a chain must cover.
MIN_RUN = 4
MAX_GAP = 8
MIN_COVERED = 0.6


class NoticeAutomaton:
    """Generalised suffix automaton of phrases and notices, each a list of words."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        self.labels = [*phrases.values(), *notices]
        texts = [words(t.encode()) for t in (*phrases, *notices.values())]
        self.sizes = [len(t) for t in texts]
        for number, text in enumerate(texts):
            state = 0
            for at, word in enumerate(text):
                state = self._extend(state, word, ends)
                ends[state].add((number, at))
        # A state's run also ends wherever the longer runs that it is a suffix of end.
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        ends[0] = set()
        self.ends = [sorted(e for e in found if e[0] >= len(phrases)) for found in ends]
        own = [[n for n, at in found if n < len(phrases) and at == self.sizes[n] - 1
                and self.longest[self.link[s]] < self.sizes[n] <= self.longest[s]] if s else []
               for s, found in enumerate(ends)]
        # Phrases that end where a state's run ends: its own and those of shorter suffixes.
        self.phrases: list[list[int]] = [[] for _ in own]
        for state in sorted(range(1, len(own)), key=self.longest.__getitem__):
            self.phrases[state] = self.phrases[self.link[state]] + own[state]

    def _state(self, longest: int, moves: dict[bytes, int], link: int, ends: list) -> int:
        self.next.append(moves)
        self.longest.append(longest)
        self.link.append(link)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, ends: list) -> int:
        """The state reached by a word, with no run longer than the one that leads to it."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target], ends)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._state(self.longest[last] + 1, {}, 0, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, int]]]:
        """Phrases as (first word, label), and longest runs as (last word, length, notice, its word)."""
        places, runs = [], []
        state = length = 0
        moves, link, longest, root = self.next, self.link, self.longest, self.next[0]
        for at, word in enumerate(text):
            if not state and word not in root:
                continue
            before = (state, length)
            while state and word not in moves[state]:
                state = link[state]
                length = longest[state]
            if length < before[1] >= MIN_RUN:
                runs += [(at - 1, before[1], n, end) for n, end in self.ends[before[0]]]
            if word in moves[state]:
                state = moves[state][word]
                length += 1
                for phrase in self.phrases[state]:
                    if self.sizes[phrase] <= length:
                        places.append((at - self.sizes[phrase] + 1, self.labels[phrase]))
        if length >= MIN_RUN:
            runs += [(len(text) - 1, length, n, end) for n, end in self.ends[state]]
        return places, runs

    def covered(self, runs: list[tuple[int, int, int, int]]) -> dict[int, tuple[float, int, int]]:
        """Best span per notice: share of its words in one chain of runs, first and last word."""
        best: dict[int, tuple[float, int, int]] = {}
        open_chains: dict[int, list] = defaultdict(list)
        for last, length, notice, end in runs:
            first = last - length + 1
            chain = (length, first, end, last)
            kept = []
            for size, began, reached, stopped in open_chains[notice]:
                if first - stopped > MAX_GAP + 1:
                    continue
                kept.append((size, began, reached, stopped))
                gained = min(length, end - reached, last - stopped)
                if gained > 0 and size + gained > chain[0]:
                    chain = (size + gained, began, end, last)
            open_chains[notice] = [*kept, chain]
            share = chain[0] / self.sizes[notice]
            if share > best.get(notice, (0.0,))[0]:
                best[notice] = (share, chain[1], last)
        return best


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Licence evidence per document row.

    Columns: doc_id, n_words, n_base (places of settling phrases), first_word and last_word
    (their smallest and largest start), base_labels, labels (with those of covered notices),
    score (1 with a phrase, else the largest covered share of a notice) and spans (label,
    first and last word, covered share).  A null text has no words and no licence.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(phrases, notices)
        span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                          ("covered", pa.float64())])
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        for batch in batches:
            rows = []
            for text in map(words, utf8_values(batch, "text")):
                places, runs = automaton.scan(text)
                best = automaton.covered(runs) if runs else {}
                spans = [{"label": automaton.labels[n], "first": first, "last": last, "covered": share}
                         for n, (share, first, last) in sorted(best.items()) if share >= MIN_COVERED]
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                score = 1.0 if places else max((share for share, _, _ in best.values()), default=0.0)
                rows.append((len(text), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)),
                             ",".join(sorted(base | {s["label"] for s in spans})), score, spans))
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                       "labels", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
              "first_word long, last_word long, base_labels string, labels string, score double, "
              "spans array<struct<label:string,first:long,last:long,covered:double>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence evidence of all documents."""
    return scan_licenses(table(spark, tables_dir, "documents"))
