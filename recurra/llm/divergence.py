"""How far the sources of a language differ in the words they use.

Each source's word counts form a segment tree over term ids.  Equal subtrees are one node,
in all trees, so two sources are compared by walking their trees together and pricing each
pair of nodes once, however often it occurs.  The ids of a language are cut into ranges of
bounded size, whose trees fit a task; sums over the ranges give the whole.  All arithmetic
is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.text import table, utf8_values
from recurra.sources.sinks import write_job_table

# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
# Terms listed for each source.
TOP_TERMS = 10
# Terms in a range of ids, on average, and counts that a task gathers before it passes them on.
RANGE = 4096
HELD_COUNTS = 400_000
# Parts that a probability of one is cut into.
WHOLE = 10**9

# Lower-cases A-Z, keeps letters and the bytes of non-ASCII characters; the rest is blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, for some documents at a time."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows() -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (counts, docs) in held.items() for term, n in counts.items()]
        held.clear()
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 5, kinds)], names=names)

    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                      utf8_values(batch, "text")):
            terms = text.translate(_TERM_BYTES).split()
            counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            docs.update(set(terms))
        if sum(len(counts) for counts, _ in held.values()) > HELD_COUNTS:
            yield rows()
    yield rows()


def kept_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Columns lang, term and counts (source and n), for terms in enough documents of their language."""
    counted = documents.mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least).select("lang", F.col("term").cast("string").alias("term"), "counts"))


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Segment trees over the rows of a matrix, with one node for all equal subtrees.

    The number of columns is a power of two.  Returns each row's root, and for each level
    from the top the left and right children of its nodes; the lowest children are counts.
    """
    levels, nodes = [], counts
    while nodes.shape[1] > 1:
        left, right = nodes[:, ::2], nodes[:, 1::2]
        width = int(nodes.max()) + 1
        pairs, nodes = np.unique(left * width + right, return_inverse=True)
        nodes = nodes.reshape(left.shape)
        levels.append((pairs // width, pairs % width))
    return nodes[:, 0], levels[::-1]


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(p + q, 1)


def tree_divergences(row: int, roots: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], shares: np.ndarray) -> np.ndarray:
    """Summed price of one tree against each tree; ``shares`` has the share of each count per tree."""
    other, times = np.arange(len(roots)), np.ones(len(roots), np.int64)
    mine, theirs = np.full(len(roots), roots[row]), roots
    for left, right in levels:
        width = int(max(left.max(), right.max())) + 1
        pairs = np.concatenate([(other * width + side[mine]) * width + side[theirs] for side in (left, right)])
        pairs, at = np.unique(pairs, return_inverse=True)
        times = np.bincount(at, np.concatenate([times, times])).astype(np.int64)
        other, mine, theirs = pairs // width // width, pairs // width % width, pairs % width
    out = np.zeros(len(roots), np.int64)
    np.add.at(out, other, times * _price(shares[row][mine], shares[other, theirs]))
    return out


def _compare_range(lang: str, n_terms: int, sources: list[dict], terms: list[dict], top: int) -> Iterator[tuple]:
    """Rows lang, source, part, item, value of one range of terms; the last tree is the language's."""
    place = {s["source"]: i for i, s in enumerate(sources)}
    terms.sort(key=lambda t: (sum(c["n"] for c in t["counts"]), t["term"].encode()))
    counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
    for column, term in enumerate(terms):
        for c in term["counts"]:
            counts[place[c["source"]], column] = c["n"]
    counts[-1] = counts.sum(axis=0)
    known, leaves = np.unique(counts, return_inverse=True)
    totals = [s["n"] for s in sources]
    whole = np.array([n + 2 * n_terms for n in (*totals, sum(totals))], object)
    shares = (1 + WHOLE * (known.astype(object) + 2) // whole[:, None]).astype(np.int64)
    # A last leaf without any share fills the trees up.
    shares = np.hstack([shares, np.zeros((len(shares), 1), np.int64)])
    padded = np.full((len(counts), 1 << (len(terms) - 1).bit_length()), len(known))
    padded[:, :len(terms)] = leaves.reshape(counts.shape)

    roots, levels = shared_trees(padded)
    q = shares[-1][padded[-1, :len(terms)]]
    for i, source in enumerate(sources):
        values = tree_divergences(i, roots[:-1], levels, shares)
        yield from ((lang, source["source"], "pair", other["source"], int(values[j]))
                    for j, other in enumerate(sources) if j != i)
        p = shares[i][padded[i, :len(terms)]]
        more = np.flatnonzero((counts[i] > 0) & (p > q))
        best = sorted((-value, terms[k]["term"].encode(), k) for value, k in zip(_price(p[more], q[more]).tolist(), more.tolist()))
        yield from ((lang, source["source"], "term", terms[k]["term"], -value) for value, _, k in best[:top])


def _compare(top: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(_compare_range(row["lang"], row["n_terms"], row["sources"], row["terms"], top))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 5, kinds.values())], names=list(kinds))

    return compare


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value and rank.

    Part ``pair`` prices a source against each other one of its language; part ``term``
    lists the terms that it uses more than the language does, up to ``top``.  Null texts,
    languages and sources count as empty ones, and repeated rows one by one.  A source
    without any kept term is compared all the same; where a language keeps none, all
    values are zero.
    """
    spark = documents.sparkSession
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = write_job_table(spark, kept_terms(texts, least), "kept_terms")
    held = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = texts.select("lang", "source").distinct().join(held, ["lang", "source"], "left").fillna(0, "n")
    langs = write_job_table(spark, sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
                            .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left"), "languages")

    ranges = (terms.join(langs.select("lang", F.ceil(F.col("n_terms") / RANGE).alias("ranges")), "lang")
              .groupBy("lang", F.expr("pmod(xxhash64(term), ranges)").alias("range"))
              .agg(F.collect_list(F.struct("term", "counts")).alias("terms")).join(langs, "lang"))
    compared = ranges.select("lang", "n_terms", "sources", "terms").mapInArrow(
        _compare(top), "lang string, source string, part string, item string, value long")
    pairs = (langs.select("lang", "sources", F.explode("sources.source").alias("source"))
             .select("lang", "source", F.lit("pair").alias("part"), F.explode("sources.source").alias("item"),
                     F.lit(0).cast("long").alias("value")).where("source <> item"))
    found = compared.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(table(spark, tables_dir, "documents"))
