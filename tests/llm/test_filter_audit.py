"""The filter audit against a direct run of every order on documents made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

from recurra.llm.filter_audit import audit_filters

LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", LONG, LONG, LONG + " #", "A" * 300 + LONG, "same " * 80, "same " * 80, "X $ " * 5, "one word",
         LONG.upper() + " %", " \n ", LONG + "\x0b\x0cé" * 9000, LONG]
SOURCES = ["s", None, "", "t"]


def _failed(rows):
    out = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, failed in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }.items() if failed})
    return out


def _expected(rows, good, toxic):
    failed, out = _failed(rows), {}
    for part in {source or "" for *_, source in rows}:
        inside = [k for k, row in enumerate(rows) if (row[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(inside)
            for step, name in enumerate(order, 1):
                gone = {k for k in left if name in failed[k]}
                left -= gone
                removed_by[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in failed[k] for k in inside) - len(gone),
                    sum(failed[k] == {name} for k in inside), sum(rows[k][0] in good for k in gone),
                    sum(rows[k][0] in toxic for k in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


def test_every_order_and_step(spark):
    # Ids 3 and None repeat, and the labels hold a repeated and an unknown id.
    rows = [(i, text, SOURCES[i % 4]) for i, text in enumerate(TEXTS)] + [(3, LONG, "t"), (None, LONG, "s"), (None, None, "s")]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows],
                                 "doc_id long, text string, source string, part string, n int")
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 1), (3, 0, 0), (7, 1, None), (8, None, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert found == _expected(rows, {0, 3, 7}, {3, 8})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
