"""Token ids of documents in ORC files.

Documents are written in ascending id order.  ORC keeps the ids as run-length encoded
integers in stripes that Spark reads in parallel; a row index and a Bloom filter on the
document id let a reader that asks for a few documents skip all other stripes and row
groups from the metadata alone.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.config import new_run_dir
from recurra.llm.text import table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Distinct pieces of text whose ids a worker gathers before it forgets those not met since the last time.
CACHED_PIECES = 250_000
ROWS_PER_BATCH = 512

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# White space that is neither a blank nor a line feed; none lies beyond the ideographic space.
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_WORD = re.compile(rf"([ ]?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece; those of a word alone come straight from the model."""
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece)
        if ids is None:
            word = _WORD.fullmatch(piece)
            if word is None:
                ids = self._whole(piece)
            elif word[2]:
                ids = self._piece(word[1]) + self._piece(word[2])
            else:
                shown = piece.encode().decode("latin-1").translate(self.letters)
                ids = array("i", [token.id for token in self.tokenizer.model.tokenize(shown)]).tobytes()
        self.known[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        # A single blank or line feed between other characters starts a new piece for the
        # tokenizer.  Texts with other white space or special tokens are encoded whole.
        if (len(text.split()) != text.count(" ") + text.count("\n") + 1
                or "\x01" in text or "<|" in text or any(c in text for c in _OTHER_SPACES)):
            return self._whole(text)
        pieces = text.replace(" ", "\x01 ").replace("\n", "\x01\n\x01").split("\x01")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > CACHED_PIECES:
                self.older, self.known = known, {}
            return b"".join(map(self._piece, pieces))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    if tokenizer_file not in _encoders:
        # The worker may still hold memory of an earlier job's batches.
        pa.default_memory_pool().release_unused()
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Columns doc_id and tokens: the ids of each whole text with the end id after them.

    A null or empty text has the end id alone.  Rows are neither merged nor dropped.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], dtype="<i4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                rows = [encoder.encode(text) + end if text else end
                        for text in batch.column("text").to_pylist()]
                offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(rows), dtype="<i4"))
                tokens = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens],
                                                 names=["doc_id", "tokens"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, tokens array<int>"))


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Write the token ids of all documents to a new folder of ORC files, by ascending doc_id.

    Repeated ids stand next to each other, ordered by a hash of the text, by which files may
    also part them; null ids come first.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (encode_documents(ordered, tokenizer_file, end_id).write
     .option("compression", "zstd")
     .option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Stored documents (doc_id, tokens), or only those asked for, found through the metadata."""
    stored = spark.read.schema("doc_id long, tokens array<int>").orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def file_number(name: Column) -> Column:
    """The number of a part file; names alone sort part-100000 before part-99999."""
    return F.regexp_extract(name, r"part-(\d+)", 1).try_cast("long")


def token_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies in the stream of all ids, read back from the files.

    Columns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its
    ids as little-endian 32-bit integers).  Files follow each other by the number in their names.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            offsets = tokens.offsets.to_numpy()
            ids = np.ascontiguousarray(tokens.values.to_numpy(), dtype="<i4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(crc, pa.int64()), *(batch.column(c) for c in ("file", "block", "row"))],
                names=["doc_id", "n_tokens", "ids_crc32", "file", "block", "row"])

    stored = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    placed = (stored.withColumn("block", F.col("_metadata.file_block_start"))
              .withColumn("row", F.monotonically_increasing_id()))
    measured = placed.mapInArrow(measure, "doc_id long, n_tokens long, ids_crc32 long, "
                                          "file string, block long, row long")
    sizes = stored.groupBy("file").agg(F.sum(F.size("tokens")).alias("in_file"))
    before = Window.orderBy(file_number(F.col("file")), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("base"))
    earlier = (Window.partitionBy("file").orderBy("block", "row")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (measured.join(bases, "file")
            .withColumn("start", F.col("base") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def store_tokens(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new store and return their ranges, read back from it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "token_store")
    write_tokens(documents, path, os.path.join(folder, TOKENIZER_FILE))
    return token_ranges(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ranges of all documents."""
    return store_tokens(spark, table(spark, tables_dir, "documents"))
