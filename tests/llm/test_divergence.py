"""Source divergence against a direct sum over all terms, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from recurra.llm import divergence


def _expected(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        every = sum((counts[lang, s] for s in sources), Counter())

        def share(held, term):
            return 1 + 10**9 * (held[term] + 2) // (sum(held[t] for t in kept) + 2 * len(kept))

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            mine = counts[lang, s]
            pairs = [(-sum(price(share(mine, t), share(counts[lang, o], t)) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-price(share(mine, t), share(every, t)), t.encode()) for t in kept
                     if mine[t] and share(mine, t) > share(every, t)]
            out += [(lang, s, "pair", o.decode(), -v, r) for r, (v, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t.decode(), -v, r) for r, (v, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def _compare(spark, rows, least, top):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], "text string, lang string, source string, term string, n int")
    assert sorted(tuple(r) for r in divergence.source_divergence(docs, least, top).collect()) == _expected(rows, least, top)


def test_all_pairs_and_terms(spark, monkeypatch):
    # Many ranges of ids, words in many languages' letters, sources without terms and nulls.
    monkeypatch.setattr(divergence, "RANGE", 16)
    rng = random.Random(1)
    vocabulary = [rng.choice(["w", "É", "ж", "Z"]) + "abcdefghij"[i % 10] * (1 + i // 10) for i in range(150)]
    rows = [(" ".join(vocabulary[int(rng.paretovariate(0.6)) % 150] + rng.choice(["", ",", "-x"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", None])) for _ in range(200)]
    rows += [(None, "en", "null text"), ("12 34 _", "en", "no terms"), ("rare", "fr", "x"), ("", "fr", "y"), ("only", "es", "x")]
    _compare(spark, rows, 3, 5)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
