"""Removal of long byte strings that an earlier document already holds.

All positions of a corpus are too many to sort, so equal strings are found by ranks that
double in length, and a position leaves as soon as its rank is settled.  The first rank of
a position is that of the rarest-hashed 24-byte block inside its 50-byte string; equal
strings hold equal blocks, so positions whose block no other document has are unique and
leave.  Neighbouring positions that share a block form a run, ranked next by the whole of
its text: where an earlier document has the same run, the run is settled.  Only the edges
of matches remain, and their positions are ranked by exactly the 50 bytes that count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.text import row_key, table, utf8_values
from recurra.sources.sinks import write_job_table

LENGTH = 50
BLOCK = 24
# Bytes of text hashed at once, and bytes of corpus for each bucket of ranks: a task holds
# the ranks of a bucket, about a fourteenth of its bytes, several times while it sorts them.
PIECE = 1 << 20
BYTES_PER_BUCKET = 8 << 20
LEAST_BUCKETS = 256
# Documents whose ranks are held at once, and bytes of their texts unless one alone has more.
ROWS_AT_ONCE = 4096
BYTES_AT_ONCE = 16 << 20

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_powers: list[np.ndarray] = []


class Piece:
    """Hashes of the substrings of up to PIECE bytes and a little more."""

    def __init__(self, data: np.ndarray):
        if not _powers:
            size = PIECE + LENGTH
            _powers.extend(np.cumprod(np.full(size, base, np.uint64)) for base in (_ODD, pow(_ODD, -1, 2**64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][:len(data)], out=self.sums[1:])

    def hashes(self, starts, ends) -> np.ndarray:
        """One for each substring, given as slices or arrays of positions."""
        first = starts.start or 0 if isinstance(starts, slice) else 0
        sums = self.sums[ends] - self.sums[starts]
        power = _powers[1][first:first + len(sums)] if isinstance(starts, slice) else _powers[1][starts]
        values = sums * power
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(30))


def pieces(data: np.ndarray) -> Iterator[tuple[int, Piece]]:
    """Parts of a text that together hold each of its LENGTH-byte strings once, with their offsets."""
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        yield at, Piece(data[at:at + PIECE + LENGTH - 1])


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First position, end, block rank and text rank of each run of positions that share a block."""
    out = []
    for at, piece in pieces(data):
        n = len(piece.sums) - 1
        least = piece.hashes(slice(0, n - BLOCK + 1), slice(BLOCK, n + 1))
        wide, width = LENGTH - BLOCK + 1, 1
        while width < wide:
            step = min(width, wide - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        firsts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        ends = np.append(firsts[1:], len(least))
        out.append((firsts + at, ends + at, least[firsts], piece.hashes(firsts, ends + LENGTH - 1)))
    if not out:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    return tuple(map(np.concatenate, zip(*out)))


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which compresses well when the high planes are empty."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind)] + [
        np.frombuffer(np.frombuffer(p, np.uint8).reshape(size, -1).T.tobytes(), kind) for p in parts])


def _earlier(whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry whether a smaller document has the same text."""
    order = np.argsort(doc, kind="stable") if np.any(doc[1:] < doc[:-1]) else np.arange(len(doc))
    order = order[np.argsort(whole[order], kind="stable")]
    w, d = whole[order], doc[order]
    first = np.maximum.accumulate(np.where(np.concatenate(([True], w[1:] != w[:-1])), np.arange(len(d)), 0))
    seen = np.empty(len(d), bool)
    seen[order] = d[first] < d
    return seen


def _seen_before(block: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry whether a smaller document has the same text, and whether its block needs more.

    A block needs more where other documents hold it in another text.
    """
    if not len(doc):
        return np.empty(0, bool), np.empty(0, bool)
    order = np.lexsort((doc, whole, block))
    b, w, d = block[order], whole[order], doc[order]
    new_block = np.concatenate(([True], b[1:] != b[:-1]))
    new_text = new_block | np.concatenate(([True], w[1:] != w[:-1]))
    first = np.maximum.accumulate(np.where(new_text, np.arange(len(d)), 0))
    earlier = d[first] < d
    starts = np.flatnonzero(new_block)
    group = np.cumsum(new_block) - 1
    several = ((np.add.reduceat(new_text.astype(np.int64), starts) > 1)
               & (np.minimum.reduceat(d, starts) < np.maximum.reduceat(d, starts)))[group]
    seen, more = np.empty(len(d), bool), np.empty(len(d), bool)
    seen[order], more[order] = earlier, several & ~earlier
    return seen, more


_ENTRIES = ("bucket long, block binary, whole binary, doc binary, variant binary, place binary, "
            "done_doc binary, done_variant binary, done_place binary")


def _dealt(batch: pa.RecordBatch, entries: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """One row for each bucket with the entries (block, whole, row, place) of a batch that fall in it.

    What the batch itself shows to be in an earlier document is settled here, and only
    passes through.
    """
    block, whole, row, place = map(np.concatenate, zip(*entries))
    docs, variants = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "variant"))
    doc = docs[row]
    seen = _earlier(whole ^ block, doc) if len(doc) else np.empty(0, bool)
    bucket = np.where(seen, doc.view(np.uint64) + place.astype(np.uint64), block) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    rows: dict[str, list] = {c.split()[0]: [] for c in _ENTRIES.split(", ")}
    for part in np.split(order, cuts):
        old = part[seen[part]]
        new = part[~seen[part]]
        rows["bucket"].append(int(bucket[part[0]]))
        rows["block"].append(_packed((block[new] // np.uint64(buckets)).astype(np.uint32)))
        rows["whole"].append(_packed(whole[new]))
        rows["doc"].append(_packed(doc[new]))
        rows["variant"].append(_packed(variants[row[new]]))
        rows["place"].append(_packed(place[new]))
        rows["done_doc"].append(_packed(doc[old]))
        rows["done_variant"].append(_packed(variants[row[old]]))
        rows["done_place"].append(_packed(place[old]))
    return pa.RecordBatch.from_pydict(
        rows, pa.schema([(c, pa.int64() if c == "bucket" else pa.binary()) for c in rows]))


def _settle(group: pa.Table) -> pa.Table:
    """Places per text that an earlier document has (even numbers) or that need more (odd ones)."""
    column = lambda name: group.column(name).to_pylist()
    block, doc = _unpacked(column("block"), np.uint32), _unpacked(column("doc"), np.int64)
    whole = _unpacked(column("whole"), np.uint64)
    place = _unpacked(column("place"), np.uint32).astype(np.uint64) * np.uint64(2)
    seen, more = _seen_before(block, whole, doc)
    doc = np.concatenate([doc[seen], doc[more], _unpacked(column("done_doc"), np.int64)])
    variant = _unpacked(column("variant"), np.int64)
    variant = np.concatenate([variant[seen], variant[more], _unpacked(column("done_variant"), np.int64)])
    place = np.concatenate([place[seen], place[more] + np.uint64(1),
                            _unpacked(column("done_place"), np.uint32).astype(np.uint64) * np.uint64(2)])
    order = np.lexsort((variant, doc))
    doc, variant, place = doc[order], variant[order], place[order]
    firsts = (np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1]))))
              if len(doc) else np.empty(0, int))
    return pa.table({"doc_id": pa.array(doc[firsts], pa.int64()), "variant": pa.array(variant[firsts], pa.int64()),
                     "places": pa.array([p.tobytes() for p in np.split(place, firsts[1:])][:len(firsts)], pa.binary())})


def _settled(entries: DataFrame) -> DataFrame:
    """All places found for each text."""
    return (entries.groupBy("bucket").applyInArrow(_settle, "doc_id long, variant long, places binary")
            .groupBy("doc_id", "variant").agg(F.collect_list("places").alias("places")))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are bounded in rows and in bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            fits = np.searchsorted(ends, ends[at] - sizes[at] + BYTES_AT_ONCE, "right")
            end = min(max(int(fits), at + 1), at + ROWS_AT_ONCE)
            yield batch.slice(at, end - at)
            at = end


def _data(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def _rank_runs(buckets: int):
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            entries = []
            for row, text in enumerate(utf8_values(batch, "text")):
                _, _, block, whole = runs(_data(text))
                # 40 bits tell apart the few texts around one block.
                entries.append((block, whole >> np.uint64(24), np.full(len(block), row, np.uint32),
                                np.arange(len(block), dtype=np.uint32)))
            if any(len(e[0]) for e in entries):
                yield _dealt(batch, entries, buckets)

    return rank


def _rank_positions(buckets: int):
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            entries = []
            columns = (utf8_values(batch, "text"), batch.column("places").to_pylist())
            for row, (text, places) in enumerate(zip(*columns)):
                data = _data(text)
                marked = _marked(data, places, 1)
                for at, piece in pieces(data):
                    here = marked[(marked >= at) & (marked < at + PIECE)] - at
                    rank50 = piece.hashes(here, here + LENGTH)
                    # The bucket, the block's 32 bits and these 24 make up the whole hash.
                    entries.append((rank50, rank50 >> np.uint64(40), np.full(len(here), row, np.uint32),
                                    (here + at).astype(np.uint32)))
            if any(len(e[0]) for e in entries):
                yield _dealt(batch, entries, buckets)

    return rank


def _marked(data: np.ndarray, places: list[bytes] | None, odd: int) -> np.ndarray:
    """Positions in the runs that are settled (even places) or need more (odd ones)."""
    found = np.frombuffer(b"".join(places or []), np.uint64)
    found = found[found % np.uint64(2) == odd] // np.uint64(2)
    if not len(found):
        return np.empty(0, np.int64)
    firsts, ends, _, _ = runs(data)
    return np.concatenate([np.arange(a, b) for a, b in zip(firsts[found], ends[found])])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove every byte that a settled position covers."""
    for batch in batches:
        rows = []
        columns = (batch.column("runs").to_pylist(), batch.column("positions").to_pylist())
        for text, in_runs, alone in zip(utf8_values(batch, "text"), *columns):
            data = _data(text)
            size = len(data)
            found = np.frombuffer(b"".join(alone or []), np.uint64)
            # Odd places only share a part of their hash with another document's string.
            found = found[found % np.uint64(2) == 0] // np.uint64(2)
            positions = np.unique(np.concatenate([_marked(data, in_runs, 0), found.astype(np.int64)]))
            edges = np.zeros(size + 1, np.int32)
            edges[positions] += 1
            edges[positions + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (size > 0 and gone[0]))
            rows.append((size, int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, list(zip(*rows)) or [()] * 4, types)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_variant(documents: DataFrame) -> DataFrame:
    """Columns doc_id, text and variant, which tells apart different texts with one id.

    It is 0 for nearly all rows and then takes no space: only further texts of an id have
    their row key there.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    several = write_job_table(documents.sparkSession, texts.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(row_key()).alias("_least"), F.max(row_key()).alias("_most")).where("_least <> _most").drop("_most"), "repeated_ids")
    further = F.col("_least").isNotNull() & (row_key() != F.col("_least"))
    return texts.join(several, "doc_id", "left").select(
        "doc_id", "text", F.when(further, row_key()).otherwise(F.lit(0)).cast("long").alias("variant"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256.

    A byte goes if any 50-byte string over it also starts in a document with a smaller id.
    A null or short text keeps all it has.  Rows with equal ids count as one document, so
    they don't remove each other, but each keeps its own places; rows without an id remove nothing and keep everything.
    """
    spark = documents.sparkSession
    texts = _with_variant(documents)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, size // BYTES_PER_BUCKET)
    in_runs = write_job_table(spark, _settled(
        texts.where("doc_id is not null").mapInArrow(_rank_runs(buckets), _ENTRIES)), "settled_runs")
    alone = write_job_table(spark, _settled(
        texts.join(in_runs, ["doc_id", "variant"]).mapInArrow(_rank_positions(buckets), _ENTRIES)), "settled_positions")
    found = (in_runs.withColumnRenamed("places", "runs")
             .join(alone.withColumnRenamed("places", "positions"), ["doc_id", "variant"], "left"))
    return texts.join(found, ["doc_id", "variant"], "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without the strings that earlier ones hold."""
    return remove_repeats(table(spark, tables_dir, "documents"))
