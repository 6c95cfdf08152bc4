"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ten consecutive words of a test item is a pattern; a shorter item is one
pattern.  A table of word blocks tells how far the search may jump without missing a
pattern, so most words are never looked at; where a block ends patterns, those in its
bucket are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.text import table, utf8_values, words

WINDOW = 10
BLOCK = 3
# Text of test items searched for in one pass; more items take more passes.
BYTES_PER_PASS = 16 << 20

_FOUND = "spans array<struct<first:long,last:long>>, items array<long>"


class BlockShiftSearch:
    """Finds all occurrences of equally long word patterns."""

    def __init__(self, patterns: Iterable[tuple[bytes, ...]]):
        patterns = list(patterns)
        self.length = len(patterns[0])
        self.block = min(BLOCK, self.length)
        self.farthest = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        # By last block, then by first block.
        self.buckets: dict = defaultdict(lambda: defaultdict(list))
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block:end]
                self.shifts[key] = min(self.shifts.get(key, self.farthest), self.length - end)
            self.buckets[pattern[-self.block:]][pattern[:self.block]].append(pattern)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of each occurrence, in order."""
        length, block, shifts, farthest = self.length, self.block, self.shifts, self.farthest
        end, n = length, len(text)
        while end <= n:
            last = tuple(text[end - block:end])
            shift = shifts.get(last, farthest)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern in self.buckets[last].get(tuple(text[start:start + block]), ()):
                if tuple(text[start:end]) == pattern:
                    yield start, pattern
            end += 1


def item_windows(text: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Patterns of one test item."""
    if not text:
        return set()
    return {tuple(text[i:i + size]) for i in range(max(1, len(text) - size + 1))}


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, bytes]]]:
    """Test items in groups of bounded size."""
    group, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if row.text:
            group.append((row.item_id, row.text.encode()))
            held += len(group[-1][1])
        if held > BYTES_PER_PASS:
            yield group
            group, held = [], 0
    if group:
        yield group


def _shared_passes(benchmark: DataFrame) -> list:
    sc = benchmark.sparkSession.sparkContext
    return [sc.broadcast(items) for items in _passes(benchmark)] or [sc.broadcast([])]


def _searches(items: list[tuple[int | None, bytes]], size: int) -> tuple[list[BlockShiftSearch], dict]:
    """A search for each length of pattern, and the test items that hold each pattern."""
    owners: dict[tuple[bytes, ...], set] = defaultdict(set)
    for item_id, text in items:
        for pattern in item_windows(words(text), size):
            owners[pattern].add(item_id)
    by_length = defaultdict(list)
    for pattern in owners:
        by_length[len(pattern)].append(pattern)
    return [BlockShiftSearch(patterns) for patterns in by_length.values()], owners


def _scan(items, size: int, last: bool):
    """A function over batches that adds the passages of some test items to those found before.

    The last one returns the number of words in place of the text.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, owners = _searches(items.value, size)
        for batch in batches:
            spans, found, counts = [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for text, (old_spans, old_items) in zip(utf8_values(batch, "text"), before):
                text = words(text)
                counts.append(len(text))
                hits = [(start, pattern) for s in searches for start, pattern in s.search(text)]
                ids = {i for _, pattern in hits for i in owners[pattern]} - {None}
                runs = [(s["first"], s["last"]) for s in old_spans]
                runs += [(start, start + len(pattern) - 1) for start, pattern in hits]
                spans.append([{"first": a, "last": b} for a, b in merged(runs)])
                found.append(sorted(ids.union(old_items)))
            run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(counts, pa.int64()) if last else batch.column("text"),
                 pa.array(spans, pa.list_(run)), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "n_words" if last else "text", "spans", "items"])

    return scan


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint runs of positions that cover the same positions."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: doc_id, n_words, spans (word ranges hit) and items (test items found).

    Null texts have no words, and test items without words match nothing.  An item without
    an id still marks words but is not listed.  Repeated rows are searched one by one.
    """
    found = documents.select(F.col("doc_id").cast("long"), "text",
                             F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
                             F.array().cast("array<long>").alias("items"))
    passes = _shared_passes(benchmark)
    for items in passes[:-1]:
        found = found.mapInArrow(_scan(items, window, False), f"doc_id long, text string, {_FOUND}")
    return found.mapInArrow(_scan(passes[-1], window, True), f"doc_id long, n_words long, {_FOUND}")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: how many of its words lie in test passages, and a digest of the items found."""
    found = find_passages(documents, benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def _keep_clean(items, size: int):
    """A function over batches that leaves out the rows with a passage of these test items."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, _ = _searches(items.value, size)
        for batch in batches:
            texts = map(words, utf8_values(batch, "text"))
            yield batch.filter(pa.array([not any(True for s in searches for _ in s.search(text)) for text in texts],
                                        pa.bool_()))

    return keep


def keep_clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any test passage, with their columns as they were.

    Each row is judged by its own text, with or without an id, in one pass and no shuffle.
    """
    for items in _shared_passes(benchmark):
        documents = documents.mapInArrow(_keep_clean(items, window), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of all documents by all benchmark items."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
