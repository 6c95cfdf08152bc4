"""Language of documents from n-grams kept in one Bloom filter per language.

The filters are sliced by bit: position i of the table is a mask with a bit per language,
so that looking up an n-gram reads a few masks, and their conjunction names all languages
that contain it.  The hits of each language over a text, corrected for the share that its
filter would report by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.text import table
from recurra.sources.sinks import write_job_table

GRAM = 4
# Most labelled documents per language, about, that the filters are learned from.
SAMPLE_PER_LANGUAGE = 2000
# N-grams per language in the filters, most frequent first.
GRAMS_PER_LANGUAGE = 3000
TABLE_BITS = 17
PROBES = 3
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point whether it is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def grams(text: str) -> np.ndarray:
    """64-bit hashes of a text's lower-cased letter n-grams; other characters part words."""
    points = np.frombuffer(f" {text.lower()}{' ' * (GRAM - 1)}".encode("utf-32-le", "surrogatepass"),
                           dtype="<u4")
    points = np.where(_is_letter()[points], points, 32).astype(np.uint64)
    n = len(points) - GRAM + 1
    out = points[:n].copy()
    for i in range(1, GRAM):
        out = (out << np.uint64(16)) ^ (out >> np.uint64(48)) ^ points[i:i + n]
    # An n-gram needs a letter in its second place, which leaves out runs of blanks.
    out = out[points[1:n + 1] != 32]
    out *= np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Table positions of each n-gram."""
    return [((hashes >> np.uint64(TABLE_BITS * i)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
            for i in range(PROBES)]


class LanguageFilters:
    """Bit-sliced Bloom filters of up to 64 languages for each plane of masks."""

    def __init__(self, by_language: dict[str, np.ndarray]):
        self.languages = sorted(by_language)
        self.planes = np.zeros((-(-len(self.languages) // 64), 1 << TABLE_BITS), np.uint64)
        chance = []
        for number, language in enumerate(self.languages):
            bit, plane = np.uint64(1 << number % 64), self.planes[number // 64]
            for slots in _slots(by_language[language]):
                plane[slots] |= bit
            chance.append(np.count_nonzero(plane & bit) / len(plane))
        self.by_chance = np.array(chance) ** PROBES

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and the share of the text's n-grams that speak for it, from 0 to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        slots = _slots(grams(text))
        hits = []
        for number in range(0, len(self.languages), 64):
            plane = self.planes[number // 64]
            masks = plane[slots[0]]
            for more in slots[1:]:
                masks &= plane[more]
            hits += [np.count_nonzero(masks & np.uint64(1 << bit))
                     for bit in range(min(64, len(self.languages) - number))]
        share = np.array(hits) / max(1, len(slots[0]))
        share = (share - self.by_chance) / (1 - self.by_chance)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def learn_filters(labelled: DataFrame) -> LanguageFilters:
    """Filters from the columns doc_id, text and lang; rows without text or language teach nothing.

    Of a language with more documents than SAMPLE_PER_LANGUAGE, a share is taken by the hash
    of doc_id, so that about that many remain.  What reaches the driver is bounded by the
    number of languages times GRAMS_PER_LANGUAGE.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = write_job_table(labelled.sparkSession, labelled.groupBy("lang").agg(
        F.count("*").alias("in_lang")), "language_sizes")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("in_lang")
    sample = (labelled.join(sizes, "lang")
              .where(drawn < F.lit(SAMPLE_PER_LANGUAGE * 1_000_000)).select("lang", "text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(grams(text))
            for lang, found in texts.items():
                values, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)),
                     pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counted = (sample.mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = counted.withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    by_language: dict[str, list[int]] = {}
    for row in kept.select("lang", "gram").collect():
        by_language.setdefault(row.lang, []).append(row.gram)
    return LanguageFilters({lang: np.array(found, np.int64).view(np.uint64)
                            for lang, found in by_language.items()})


def predict_languages(documents: DataFrame, filters: LanguageFilters, *kept: str) -> DataFrame:
    """Columns doc_id and those named in kept, with lang_pred and score from the text alone.

    A text that is null or has no letter gets ``und`` and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    rows = documents.select("doc_id", *kept, "text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *kept)),
                 pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                names=["doc_id", *kept, "lang_pred", "score"])

    schema = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("doc_id", *kept)]
    return rows.mapInArrow(predict, ", ".join([*schema, "lang_pred string", "score double"]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from those that are not held out.

    A document is held out if the crc32 of its id, written in digits, leaves 2 when divided
    by 4, and one without an id never is; held_out tells which ones measure the accuracy.
    """
    documents = table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    filters = learn_filters(documents.where(~F.col("held_out")))
    return predict_languages(documents, filters, "held_out").select(
        "doc_id", "held_out", "lang_pred", "score")
