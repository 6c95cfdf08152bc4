"""Words of a text as the corpus operators see them, and access to the corpus tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.enrich import sized_broadcast

# Lower-cases A-Z, keeps digits, letters and every byte of a non-ASCII character, and
# turns all other bytes into a blank, so that split() yields the words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90
                    else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                    else 32 for b in range(256))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table stored as Parquet under the tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key() -> Column:
    """A hash that only rows with equal doc_id and text share, also where either is null."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text")


def without_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key isn't among the rejected ones (column row).

    The keys are broadcast while a check finds them few, so that texts stay where they are.
    """
    rejected = sized_broadcast(rejected)
    return documents.join(rejected, row_key() == rejected["row"], "left_anti")


def blank_apart(utf8: bytes) -> bytes:
    """The text in lower case with every byte that belongs to no word turned into a blank."""
    return utf8.translate(_WORD_BYTES)


def words(utf8: bytes | None) -> list[bytes]:
    """Lower-cased words (runs of digits, letters and non-ASCII characters); null has none."""
    return blank_apart(utf8).split() if utf8 else []


def utf8_values(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column of a batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()
