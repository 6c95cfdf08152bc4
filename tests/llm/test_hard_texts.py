"""Corpus operators on made-up texts that are easy to get wrong."""

from __future__ import annotations

import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from recurra.llm import language, main_text, mixing, near_duplicates, revisits, token_store


def test_token_ids_with_any_white_space():
    encoder = token_store.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    rng = random.Random(2)
    texts = ["a\n\n\nb\tc\td"] + ["".join(rng.choice(["a", "Bc,", "é", "12", " ", " ", "\n", "\t", "\r", " ", "　"])
                                         for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == ids, repr(text)


def test_files_follow_each_other_by_number(spark):
    names = ["part-99999-x.orc", "part-100000-x.orc", "part-00002-x.orc"]
    df = spark.createDataFrame([(n,) for n in names], "name string").orderBy(token_store.file_number(F.col("name")))
    assert [r.name for r in df.collect()] == [names[2], names[0], names[1]]


def test_blocks_of_broken_markup():
    def text(source):
        return [found for _, found in main_text.page_blocks(source)]

    assert text("<p data=don't>One</p><p title='a > b'>Two &amp; three</p><p>it's</p>") == ["One", "Two & three", "it's"]
    assert text('<p title="open>Four</p>') == ["Four"]
    assert text("<br/><p class=x/>1 < 2 <b>and</b> so on") == ["1 < 2 and so on"]
    for unclosed in ("<a ", "<script ", "<! ", "<a b='x' "):
        start = time.perf_counter()
        main_text.page_blocks(unclosed * 20_000)
        assert time.perf_counter() - start < 3


def test_main_text_of_pages_with_and_without_marked_articles(spark):
    # Made-up pages: a menu, an article of several paragraphs and a footer.
    def page(i, article):
        body = "".join(f"<p>Paragraph {k} of story {i} tells what happened next.</p>" for k in range(4))
        return (i, f"http://a/{i}", f"<html><body><nav><a href=x>Home</a></nav><{article}>{body}</{article}><footer>Terms</footer></body></html>")

    for article in ("article", "div"):
        pages = spark.createDataFrame([page(i, article) for i in range(60)], "page_id long, url string, html string")
        found = main_text.main_texts(pages, main_text.learn_labeller(pages)).collect()
        right = sum(r.text == " ".join(f"Paragraph {k} of story {r.page_id} tells what happened next." for k in range(4)) for r in found)
        assert right >= 57, article


def test_numbers_and_signs_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ² ①", "en"), (2, "the cat sat on the mat " * 9, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.learn_filters(docs)).collect()}
    assert found == {1: "und", 2: "en"}


def test_revisit_after_an_error_stands_for_the_page_before_it(spark):
    rows = [(1, 0, "response", 200), (2, 1, "response", 503), (3, 2, "response", 206), (4, 3, "revisit", 304)]
    captures = spark.createDataFrame([(i, "http://a.org", f"2024-01-0{1 + day // 2} 0{day}:00:00", kind, status, None, None)
                                      for i, day, kind, status in rows],
                                     "record_id long, url string, captured_at string, kind string, status int, "
                                     "headers map<string,string>, digest string")
    captures = captures.withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    assert {r.record_id: r.source_id for r in revisits.resolve_revisits(captures).collect()} == {1: 1, 2: 2, 3: 3, 4: 1}


def test_sampled_labels_keep_all_of_a_rare_domain(spark):
    labelled = spark.range(20_000).selectExpr("id doc_id", "if(id % 100 = 0, 'toxic', 'clean') domain")
    found = {r.domain: r["count"] for r in mixing.sampled_labels(labelled, 1000).groupBy("domain").count().collect()}
    assert found["toxic"] == 200 and 850 < found["clean"] < 1150


def test_links_of_a_large_group_are_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{rng.randrange(10**9)}" if rng.random() < 0.012 else w for w in base) for _ in range(120)]
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (2000, 17):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = {r.doc_id: r.n_links for r in near_duplicates.group_near_duplicates(docs).collect()}
        assert sum(found.values()) >= 0.99 * sum(links) and all(found[i] <= n for i, n in enumerate(links))
