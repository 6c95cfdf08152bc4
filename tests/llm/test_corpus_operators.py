"""Corpus operators against direct computations on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from recurra.llm import (decontaminate, language, licenses, main_text, mixing, near_duplicates,
                         quality, repeats, revisits, token_store)

WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(WORDS)
# Made-up texts: null, empty, blank, short, long, a copy, a near copy and odd characters.
TEXTS = [None, "", " \n\t ", "one", LONG, LONG, LONG.replace("w150 ", "other "), "é  ñ\x01 <|endoftext|> don't 12,5\n\nx",
         "Released under the MIT License. " + " ".join(WORDS[:60])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else "en", "s", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_token_store_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    found = {r.doc_id: r for r in token_store.store_tokens(spark, docs).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        row = found[i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.store_tokens(spark, none).count() == 0


def test_passages_of_items(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(WORDS[20:35])), (2, "one"), (3, None), (4, "absent words")],
                                  "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_items) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (15, 1), 5: (15, 1), 6: (15, 1), 7: (0, 0), 8: (15, 1)}
    assert decontaminate.contamination(none, items).count() == 0


def test_licences(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[8].base_labels, found[8].first_word, found[8].score) == ("mit", 1, 1.0)
    assert all(found[i].labels == "" and found[i].first_word is None for i in range(8))


def test_covered_notice_without_phrase(spark):
    text = "header " + licenses.NOTICES["isc"] + " footer"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.labels) == (0, "isc") and row.score > 0.9


def test_near_duplicates(docs, none):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {i: found[i] for i in (4, 5, 6)} == {4: (4, 2), 5: (4, 2), 6: (4, 2)}
    assert all(found[i] == (i, 0) for i in (0, 1, 2, 3, 7, 8))
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_repeated_strings(docs, none):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        left = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i].n_removed, found[i].kept_sha256) == (len(gone), hashlib.sha256(left).hexdigest())
    assert repeats.remove_repeats(none).count() == 0


def test_texts_with_one_id_lose_only_their_own_repeats(spark):
    # Made-up texts: id 2 has a long text that repeats id 1's end, a short one, and one that repeats its start.
    own = " ".join(f"own{i}" for i in range(200))
    rows = [(1, LONG), (2, f"{own} {LONG[-400:]}"), (2, own[:120]), (2, f"{LONG[:300]}# {own[:90]}")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    earlier = {LONG[k:k + 50] for k in range(len(LONG) - 49)}
    gone = [{k + j for k in range(len(text) - 49) if i > 1 and text[k:k + 50] in earlier for j in range(50)} for i, text in rows]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == sorted(
        (i, len(text), len(g)) for (i, text), g in zip(rows, gone))


def test_only_strings_of_earlier_documents_are_cut():
    for place, removed in ((14, 50), (15, 0)):
        batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [LONG], "runs": pa.array([None], pa.list_(pa.binary())),
                                            "positions": [[np.array([place], np.uint64).tobytes()]]})
        assert next(repeats._cut([batch])).column("n_removed").to_pylist() == [removed]


def test_quality_counts(docs):
    row = quality.measure(docs.drop("n_words")).where("doc_id = 4").first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (300, 0, False)
    repeated = docs.sparkSession.createDataFrame([("a b c x a b c\na # b\na # b",)], "text string")
    row = quality.measure(repeated).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 2, 1, 12)


def test_language_of_texts_without_letters(docs):
    filters = language.learn_filters(docs)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, filters).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and found[4] == "en"


def test_rates_reach_targets(spark):
    rows = [(100, 1.0, 0.0)] * 8 + [(100, 0.0, 1.0)] * 2
    members = spark.createDataFrame(rows, "n_tokens long, p0 double, p1 double")
    _, told = mixing.fit_rates(members, {"clean": 0.5, "poor": 0.5})
    assert told[1]["reached"] == pytest.approx(800, rel=0.01)


def test_rates_reach_the_share_of_a_rare_domain(spark):
    rows = [(100, 1.0, 0.0)] * 990 + [(100, 0.1, 0.9)] * 10
    members = spark.createDataFrame(rows, "n_tokens long, p0 double, p1 double")
    rated, told = mixing.fit_rates(members, {"clean": 0.9, "poor": 0.1})
    assert told[1]["wanted"] == pytest.approx(99100 / 9)
    assert told[1]["reached"] == pytest.approx(99100 / 9, rel=0.02)
    assert rated.selectExpr("sum(n_tokens * p1 * rate)").first()[0] == pytest.approx(told[1]["reached"])


def test_gradient_of_the_labeller():
    rng = np.random.default_rng(0)
    labeller = main_text.BlockLabeller()
    batch = main_text.padded([rng.random((n, 257), np.float32) for n in (3, 5)], [np.ones(3), np.zeros(5)])

    def loss() -> float:
        p = labeller.scores(*batch[:2])
        return float(-(np.log(np.where(batch[2] > 0, p, 1 - p)) * batch[1]).sum() / batch[1].sum())

    slopes = labeller.gradient(*batch)
    for name in ("hf", "hb", "xf", "out"):
        at = (1,) * labeller.weights[name].ndim
        labeller.weights[name][at] += 0.02
        up = loss()
        labeller.weights[name][at] -= 0.04
        down = loss()
        labeller.weights[name][at] += 0.02
        assert slopes[name][at] == pytest.approx((up - down) / 0.04, abs=2e-3)


def test_revisits(spark):
    rows = [(1, "http://A.org/x", "2024-01-01 00:00:00", "response", 200, {"ETag": "a", "Server": "s"}, "d"),
            (2, "https://a.org/x/", "2024-01-05 00:00:00", "revisit", 304, {"etag": "a", "Date": "now"}, None),
            (3, "http://a.org/x", "2024-01-06 00:00:00", "revisit", 304, {"etag": "b"}, None),
            (4, None, None, "revisit", 304, None, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, status int, "
                                           "headers map<string,string>, digest string")
    captures = captures.withColumn("captured_at", captures.captured_at.cast("timestamp"))
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert [found[i].outcome for i in (1, 2, 3, 4)] == ["response", "resolved", "changed", "missing"]
    assert found[2].source_id == 1 and found[2].merged_headers == {"etag": "a", "server": "s", "date": "now"}


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows without ids, with repeated ids and repeated rows, and with clashing names."""
    other = " ".join(f"v{i}" for i in range(80))
    rows = [(None, LONG), (None, LONG), (4, LONG), (4, LONG), (4, other), (None, "short"), (7, None), (None, None)]
    return spark.createDataFrame([(*r, "en", "s", 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, row int, n_words string")


def kept(documents):
    return sorted(((r.doc_id, (r.text or "")[:3]) for r in documents.collect()), key=str)


def test_one_row_of_each_class_stays(spark, odd):
    found = near_duplicates.keep_one_of_each(spark, odd)
    assert found.columns == odd.columns
    assert kept(found) == [(4, "v0 "), (4, "w0 "), (7, ""), (None, ""), (None, "sho")]


def test_rows_without_id_are_judged_by_their_text(spark, odd):
    items = spark.createDataFrame([(1, " ".join(WORDS[20:35]))], "item_id long, text string")
    clean = decontaminate.keep_clean_documents(odd, items)
    assert clean.columns == odd.columns
    assert kept(clean) == [(4, "v0 "), (7, ""), (None, ""), (None, "sho")]
    good = quality.keep_good_documents(spark, odd)
    assert good.columns == odd.columns
    assert kept(good) == [(4, "v0 "), (4, "w0 "), (4, "w0 "), (None, "w0 "), (None, "w0 ")]


def test_mixing_drops_the_unwanted_domain_and_keeps_clean_documents(spark):
    marks = " ".join(f"vile{i}" for i in range(10))  # made-up words of an unwanted domain
    rows = [(i, " ".join(WORDS[i % 200:i % 200 + 60]) + (f" {marks}" if i % 10 == 0 else "")) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(900)], "doc_id long, quality int, toxic int")
    found = [r.doc_id for r in mixing.repeat_by_rate(documents, labels).collect()]
    assert not [i for i in found if i % 10 == 0]
    assert len(set(found)) > 0.95 * 810
    assert mixing.repeat_by_rate(documents.where("doc_id < 0"), labels).count() == 0


def test_few_labels_are_enough_for_plain_marks(spark):
    marks = " ".join(f"vile{i}" for i in range(10))  # made-up words of an unwanted domain
    rows = [(i, " ".join(WORDS[i % 200:i % 200 + 60]) + (f" {marks}" if i % 90 == 0 else "")) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 90 == 0)) for i in range(900)], "doc_id long, quality int, toxic int")
    found = {r.doc_id for r in mixing.repeat_by_rate(documents, labels).collect()}
    assert not [i for i in found if i % 90 == 0] and len(found) > 0.95 * 890


def test_toxic_texts_are_told_in_every_language(spark):
    # Made-up texts: each language has its own toxic root, which hardly comes twice in the same form.
    rows = []
    for i in range(4000):
        lang = ("en", "fr", "de", "es")[i % 4]
        words = [f"{lang}{(i * 7 + k * k) % 150}" for k in range(40)]
        rows.append((i, " ".join(words + [f"{lang}vi{i}"] * (i % 40 < 4)), lang, 1, int(i % 40 < 4)))
    documents = mixing.with_places(spark.createDataFrame(
        [r[:3] for r in rows], "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows], "doc_id long, quality int, toxic int")
    held_out = "doc_id % 400 >= 200"
    known = mixing.labelled_domains(labels).where(f"not {held_out}")
    found = mixing.with_membership(documents, *mixing.learn_domains(documents, known, ["clean", "poor", "toxic"]))
    for lang in ("en", "fr", "de", "es"):
        told = [(r.doc_id % 40 < 4, r.p2 > 0.5) for r in found.where(held_out).where(f"lang = '{lang}'").collect()]
        toxic, clean = ([p for t, p in told if t == kind] for kind in (True, False))
        assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_hot_id_keeps_its_place_in_the_token_store(spark):
    documents = spark.createDataFrame([(i if i < 3 else 3, f"text {i}") for i in range(40)], "doc_id long, text string")
    found = sorted(token_store.store_tokens(spark, documents).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [0, 1, 2] + [3] * 37
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
