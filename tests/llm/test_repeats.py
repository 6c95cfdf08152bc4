"""Long texts in the removal of repeated byte strings."""

from __future__ import annotations

import pyarrow as pa

from recurra.llm import repeats


def test_long_texts_are_ranked_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", 10)
    monkeypatch.setattr(repeats, "ROWS_AT_ONCE", 3)
    texts = ["aaaa", "bbbbbb", "c", None, "", "", "", "d" * 50, "e", "f" * 10]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = [part.column("text").to_pylist() for part in repeats._parts([batch])]
    assert parts == [["aaaa", "bbbbbb"], ["c", None, ""], ["", ""], ["d" * 50], ["e"], ["f" * 10]]
