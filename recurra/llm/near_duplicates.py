"""Documents whose sets of five-word shingles are alike, found by chosen paths.

A run draws a few shingles of each document by hashing, on average a little over one, such
that alike documents draw a common one with good odds.  Documents that drew the same
shingle form a bucket.  A bucket that is too large is split by further shingles, drawn anew
for that path; in small ones all documents are compared exactly.  Independent runs are
repeated until two documents at the threshold would share a bucket with the wanted
probability.  Documents with equal sets are compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.graph import connected_groups
from recurra.llm.text import blank_apart, row_key, table, utf8_values, without_rows
from recurra.operators.enrich import sized_broadcast
from recurra.sources.sinks import write_job_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
# Buckets of more documents are split while paths last.
SPLIT_ABOVE = 8
# Large buckets of alike documents are compared in blocks of about so many documents and
# shingles, so that no task holds more than two blocks, some 20 MB of shingles.
BLOCK = 2000
BLOCK_SHINGLES = 2_500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 20
_BYTE_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_POWERS: list[np.ndarray] = []


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        base = 0x9E3779B97F4A7C15
        _POWERS[:] = [np.cumprod(np.full(max(n, _SEGMENT), b, np.uint64))
                      for b in (base, pow(base, -1, 2**64))]
    return _POWERS


def word_hashes(utf8: bytes | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, from differences of a running sum over bytes."""
    out, at = [np.empty(0, np.uint64)], 0
    blank = blank_apart(utf8 or b"")
    while at < len(blank):
        end = at + _SEGMENT
        if end < len(blank):
            end = blank.rfind(b" ", at, end) + 1 or blank.find(b" ", end) + 1 or len(blank)
        part = np.frombuffer(b" " + blank[at:end] + b" ", np.uint8)
        edges = np.flatnonzero(np.diff((part != 32).view(np.int8)))
        power, inverse = _powers(len(part))
        sums = np.cumsum(_BYTE_VALUES[part] * power[:len(part)])
        starts, ends = edges[::2], edges[1::2]
        out.append((sums[ends] - sums[starts]) * inverse[starts])
        at = end
    return np.concatenate(out)


def shingle_set(utf8: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    hashes = word_hashes(utf8)
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out = _mixed(out) + hashes[i:i + n]
    return np.unique(_mixed(out))


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which two documents at the threshold share a full path with this probability.

    Of one path, two such documents draw at least one common shingle on average, nearly
    Poisson distributed, so the odds of a common path of each length follow by recursion.
    """
    shared = 1.0
    for _ in range(depth):
        shared = 1 - math.exp(-shared)
    return math.ceil(math.log(1 - recall) / math.log(1 - shared))


def chosen_paths(shingles: np.ndarray, similarity: float, runs: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level a document's paths, and the place of each one's parent in the level above."""
    levels = []
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * max(1, len(shingles))))))
    paths = _mixed(np.arange(1, runs + 1, dtype=np.uint64))
    step = max(1, (1 << 18) // max(1, len(shingles)))
    for _ in range(DEPTH):
        parents, found = [np.empty(0, np.int32)], [np.empty(0, np.uint64)]
        for at in range(0, len(paths), step):
            part = paths[at:at + step]
            drawn = _mixed(shingles ^ part[:, None])
            row, column = np.nonzero(drawn <= limit)
            parents.append((row + at).astype(np.int32))
            found.append(_mixed(drawn[row, column] + part[row]))
        paths = np.concatenate(found)
        levels.append((paths, np.concatenate(parents)))
    return levels


def _print(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _lists(parts: list[np.ndarray], kind: type) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(kind)))


def _draw(similarity: float, runs: int):
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [shingle_set(text) for text in utf8_values(batch, "text")]
            levels = list(zip(*(chosen_paths(s, similarity, runs) for s in sets)))
            columns = {"doc_id": batch.column("doc_id"), "row": batch.column("row"),
                       "print": pa.array(map(_print, sets), pa.binary()), "size": pa.array(map(len, sets), pa.int64())}
            for i, level in enumerate(levels):
                columns[f"path{i}"] = _lists([paths for paths, _ in level], np.int64)
                columns[f"up{i}"] = _lists([parents for _, parents in level], np.int32)
            yield pa.RecordBatch.from_pydict(columns)

    return draw


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets in place of the texts, each hash cut to its upper half."""
    for batch in batches:
        found = [shingle_set(text) for text in utf8_values(batch, "text")]
        right = pa.array([_print(s) == p for s, p in zip(found, batch.column("print").to_pylist())], pa.bool_())
        cut = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("copies"), batch.column("buckets"), pa.array(cut, pa.binary())],
            names=["key", "copies", "buckets", "shingles"]).filter(right)


def _buckets(distinct: DataFrame, similarity: float) -> DataFrame:
    """Columns path, blocks and key: the members of every bucket that is compared.

    Of buckets with the same members one is kept, and of those with two members only if
    their sizes allow the similarity.
    """
    spark, large, parts = distinct.sparkSession, None, []
    for level in range(DEPTH):
        paths = F.arrays_zip(F.col(f"path{level}").alias("path"), F.col(f"up{level}").alias("up"))
        members = distinct.select("key", "size", *([f"path{level - 1}"] if level else []), F.explode(paths).alias("p"))
        if large is not None:
            up = F.get(f"path{level - 1}", F.col("p.up")).alias("up")
            members = members.select("key", "size", up, "p").join(large, "up", "left_semi")
        members = members.select("key", "size", F.col("p.path").alias("path"))
        shared = write_job_table(spark, members.groupBy("path").agg(
            F.count("*").alias("n"), F.min("size").alias("low"), F.max("size").alias("high"))
            .where((F.col("n") > 2) | (F.col("n") == 2) & (F.col("low") >= similarity * F.col("high")))
            .select("path", "n", "high"), "shared_paths")
        large = shared.where(F.col("n") > SPLIT_ABOVE).select(F.col("path").alias("up"))
        small = shared if level == DEPTH - 1 else shared.where(F.col("n") <= SPLIT_ABOVE)
        parts.append(members.join(small, "path").select("path", "n", "high", "key"))
    found = write_job_table(spark, parts[0].union(parts[1]).union(parts[2]), "bucket_members")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("n") * F.col("high") / BLOCK_SHINGLES))
    kept = (found.groupBy("path", "n").agg(F.bit_xor(F.xxhash64("key")).alias("a"),
                                           F.bit_xor(F.xxhash64("key", F.lit(1))).alias("b"))
            .groupBy("n", "a", "b").agg(F.min("path").alias("path")))
    return write_job_table(spark, found.join(kept.select("path"), "path").select(
        "path", F.when(F.col("n") > SPLIT_ABOVE, blocks).otherwise(1).cast("int").alias("blocks"), "key"), "buckets")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owners, column = owners[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    width = max(64, (1 << 22) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        held[owners[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def _compare(similarity: float):
    """Links within one pair of blocks, each counted in the first bucket where its documents meet."""
    def compare(group: pa.Table) -> pa.Table:
        keys, rows = np.unique(group.column("key").to_numpy(), return_index=True)
        rows = group.take(pa.array(rows)).to_pydict()
        sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _common(sets)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if rows["i"][0] != rows["j"][0]:
            block = np.array(rows["block"])
            linked &= block[:, None] != block[None, :]
        here, met = rows["path"][0], {}
        for row, paths in enumerate(rows["paths"]):
            for path in paths:
                if path < here:
                    met.setdefault(path, []).append(row)
        for members in met.values():
            linked[np.ix_(members, members)] = False
        links = linked @ np.array(rows["copies"], np.int64)
        joined = dict(_spanning(linked))
        found = np.flatnonzero(links)
        return pa.table({
            "key": pa.array(keys[found], pa.int64()),
            "other": pa.array([int(keys[joined[i]]) if i in joined else None for i in found.tolist()], pa.int64()),
            "links": pa.array(links[found], pa.int64())})

    return compare


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect what the links connect, each document first in one of them at most."""
    waiting, out = set(np.flatnonzero(linked.any(axis=1)).tolist()), []
    while waiting:
        start = waiting.pop()
        reached = [start]
        while reached:
            new = waiting.intersection(np.flatnonzero(linked[reached.pop()]).tolist())
            waiting -= new
            reached += new
            out += [(other, start) for other in new]
    return out


def _classes(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per document row its doc_id, row key, class_id, n_links, n_copies and first_row.

    first_row is the key of the row that stands for the class: the one with the smallest id.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
    levels = [f"{kind}{i}" for i in range(DEPTH) for kind in ("path", "up")]
    types = ", ".join(f"path{i} array<long>, up{i} array<int>" for i in range(DEPTH))
    drawn = write_job_table(spark, texts.mapInArrow(
        _draw(similarity, runs_needed(similarity, recall)),
        f"doc_id long, row long, print binary, size long, {types}"), "drawn")
    distinct = write_job_table(spark, drawn.where("print is not null").groupBy("print", "size").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in levels))
        .withColumn("key", F.monotonically_increasing_id()), "distinct_sets")

    # Each member of a bucket meets every block of it, its own among them.
    met = (_buckets(distinct, similarity)
           .withColumn("block", F.expr("cast(pmod(xxhash64(key), blocks) as int)"))
           .withColumn("against", F.explode(F.expr("sequence(0, blocks - 1)")))
           .select("key", F.struct("path", "block", F.least("block", "against").alias("i"),
                                   F.greatest("block", "against").alias("j")).alias("bucket")))
    wanted = (met.groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
              .join(distinct.select("key", "print", "copies", "first.row"), "key"))
    bucket = "array<struct<path:long,block:int,i:int,j:int>>"
    sets = texts.join(wanted, "row").select("key", "copies", "print", "buckets", "text").mapInArrow(
        _sets, f"key long, copies long, buckets {bucket}, shingles binary")
    compared = (sets.withColumn("paths", F.array_distinct("buckets.path"))
                .select("key", "copies", "shingles", "paths", F.inline("buckets"))
                .groupBy("path", "i", "j").applyInArrow(_compare(similarity), "key long, other long, links long"))
    found = write_job_table(spark, compared, "found_links")

    roots = connected_groups(found.where("other is not null").select("key", "other"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = (distinct.select("key", "print", "first", "copies").join(links, "key", "left")
             .join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    classes = named.groupBy("root").agg(F.min("first").alias("of_class"))
    # Only sets with copies or links differ from what a document alone would get.
    told = named.join(classes, "root").where("copies > 1 or links is not null").select(
        "print", "of_class", "copies", "links")
    alone = F.coalesce("copies", F.lit(1)) - 1
    return drawn.select("doc_id", "row", "print").join(told, "print", "left").select(
        "doc_id", "row", F.coalesce("of_class.doc_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + alone).alias("n_links"), alone.alias("n_copies"),
        F.coalesce("of_class.row", "row").alias("first_row"))


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY,
                          recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the
    threshold; n_links counts a document's links and n_copies those to equal sets.  Linked
    documents share a class, named by its smallest doc_id.  A null text, or one without
    words, is linked to nothing.  A repeated row is a copy; a null doc_id never names a
    class that has another.
    """
    return _classes(documents, similarity, recall).select("doc_id", "class_id", "n_links", "n_copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return group_near_duplicates(table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each class, with its columns as they were: the one with the smallest id.

    Of repeated rows one stays as well.
    """
    copies = write_job_table(spark, _classes(documents).where("row <> first_row or n_copies > 0").select(
        "row", (F.col("row") == F.col("first_row")).alias("stays")), "class_copies")
    repeated = sized_broadcast(copies.where("stays").groupBy("row").count().where("count > 1").select("row"))
    others = without_rows(documents, copies.where("not stays").select("row").union(repeated))
    return others.union(documents.join(repeated, row_key() == repeated["row"], "left_semi")
                        .dropDuplicates(["doc_id", "text"]))
