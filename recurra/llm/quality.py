"""Quality rules for documents: fixed limits, then robust outliers of their text statistics.

Statistics are compared within documents of one language and source.  The centre and
covariance of each group come from its most concentrated part (the minimum-covariance-
determinant estimate), so junk in a source doesn't hide itself by widening the spread.  A
document too many standard deviations away from the centre, by Mahalanobis distance, is
rejected.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.text import row_key, table, without_rows
from recurra.sources.sinks import write_job_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Fixed limits: fewest words, and most words in repeated windows per hundred.
MIN_WORDS = 50
MAX_REPEATED = 50

# Transformed statistics with the smallest standard deviation that counts as variation;
# it keeps the covariance of uniform sources invertible.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("ln(1 + 10 * n_symbols / n_words)", 0.25),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.2),
}
# Share of a group's documents that the estimate is drawn from, and the factor that makes
# the covariance of that part comparable to that of normal data in four dimensions.
CORE = 0.75
CORE_FACTOR = 1.49
STEPS = 3
# Squared distance that one normal document in 10,000 exceeds in four dimensions.
FARTHEST = 23.5
# Sources with fewer documents in a language are estimated together.
MIN_GROUP = 50

_BLANKS = r"[\\x20\\x09-\\x0D]"
_NAMES = list(STATISTICS)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use to each document; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one) and n_repeat_words (words in
    three-word windows that the text holds twice or more).
    """
    text = "coalesce(text, '')"
    # Windows are hashed, and each hash carries its position in the low bits that positions
    # need, so one sort of integers puts equal windows side by side.
    return (documents
            .withColumn("_words", F.expr(f"array_remove(split({text}, '{_BLANKS}+'), '')"))
            .withColumn("_lines", F.expr(f"filter(split({text}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
            .withColumn("n_words", F.expr("cast(size(_words) as bigint)"))
            .withColumn("_bits", F.expr("length(bin(n_words))"))
            .withColumn("_windows", F.expr("""
                if(n_words < 3, array(), sort_array(transform(sequence(0L, n_words - 3), i ->
                   shiftleft(xxhash64(get(_words, int(i)), get(_words, int(i + 1)), get(_words, int(i + 2))),
                             _bits) | i)))"""))
            .withColumn("_repeats", F.expr("""
                sort_array(transform(
                    filter(_windows, (w, i) -> shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits)
                                            or shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits)),
                    w -> w & (shiftleft(1L, _bits) - 1)))"""))
            .withColumn("n_repeat_words", F.expr("""
                aggregate(_repeats, named_struct('reached', 0L, 'n', 0L),
                          (a, w) -> named_struct('reached', w + 3, 'n', a.n + w + 3 - greatest(a.reached, w)),
                          a -> a.n)"""))
            .withColumn("word_chars", F.expr("cast(char_length(array_join(_words, '')) as bigint)"))
            .withColumn("n_symbols", F.expr(f"cast(regexp_count({text}, '[#*$%&|<>]') as bigint)"))
            .withColumn("n_lines", F.expr("cast(size(_lines) as bigint)"))
            .withColumn("n_dup_lines", F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"))
            .withColumn("base_failed", F.expr(
                f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words"))
            .drop("_words", "_lines", "_bits", "_windows", "_repeats"))


def _with_statistics(measured: DataFrame) -> DataFrame:
    """Add the transformed statistics, and language and source with blanks for nulls."""
    return measured.withColumns(
        {name: F.when(F.col("n_words") > 0, F.expr(formula)).otherwise(0.0)
         for name, (formula, _) in STATISTICS.items()}
        | {"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})


def _distance(centre: str = "m", factor: str = "l") -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = reduce(lambda x, j: x - F.col(f"{factor}{i}{j}") * solved[j], range(i),
                      F.col(name) - F.col(f"{centre}{i}"))
        solved.append(rest / F.col(f"{factor}{i}{i}"))
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace the covariances c_ij of each group by their Cholesky factor l_ij."""
    for i, j in _PAIRS:
        known = reduce(lambda x, k: x - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
        floor = STATISTICS[_NAMES[i]][1] ** 2
        value = F.sqrt(F.greatest(known, F.lit(floor * 1e-3))) if i == j else known / F.col(f"l{j}{j}")
        estimates = estimates.withColumn(f"l{i}{j}", value)
    return estimates.drop(*(f"c{i}{j}" for i, j in _PAIRS))


def _covariances(scale: float) -> list[Column]:
    """Mean of each statistic and the scaled covariances, with the least variation added."""
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)]
    return means + [(F.covar_pop(_NAMES[i], _NAMES[j]) * scale
                     + (STATISTICS[_NAMES[i]][1] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
                    for i, j in _PAIRS]


def fit_groups(spark: SparkSession, measured: DataFrame) -> DataFrame:
    """Centre and Cholesky factor per language and group of sources, one row per source.

    Documents that fail the fixed limits take no part.  Each step keeps the documents
    nearest to the current centre and estimates anew from them; the first centre is the
    median of each statistic, with the spread between its quartiles.
    """
    rows = _with_statistics(measured.where(~F.col("base_failed"))).select("_lang", "_source", *_NAMES)
    groups = write_job_table(spark, rows.groupBy("_lang", "_source").count().select(
        "_lang", "_source", F.when(F.col("count") >= MIN_GROUP, F.col("_source")).alias("_group")), "groups")
    rows = rows.join(groups, ["_lang", "_source"]).drop("_source")
    rows = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), "_group"), F.lit("")))
    keys = ["_lang", "_group"]

    quartiles = [F.percentile_approx(name, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(f"q{i}")
                 for i, name in enumerate(_NAMES)]
    start = [F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(_NAMES))]
    for i, j in _PAIRS:
        spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
        start.append((spread * spread + STATISTICS[_NAMES[i]][1] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}"))
    estimates = write_job_table(
        spark, _factored(rows.groupBy(*keys).agg(*quartiles).select(*keys, *start)), "estimates")
    for _ in range(STEPS):
        near = rows.join(estimates, keys).withColumn("_far", _distance()).select(*keys, *_NAMES, "_far")
        core = write_job_table(spark, near.groupBy(*keys).agg(
            F.percentile_approx("_far", CORE, 1000).alias("_reach")), "reach")
        estimates = write_job_table(spark, _factored(
            near.join(core, keys).where("_far <= _reach").groupBy(*keys).agg(*_covariances(CORE_FACTOR))),
            "estimates")
    named = groups.withColumn("_group", F.coalesce(F.concat(F.lit("="), "_group"), F.lit("")))
    return write_job_table(spark, named.join(estimates, keys).drop("_group"), "limits")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add distance (squared, null without an estimate) and kept to measured documents."""
    judged = _with_statistics(measured).join(limits, ["_lang", "_source"], "left")
    return (judged.withColumn("distance", _distance())
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST))
            .select(*measured.columns, "distance", "kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fixed limits and verdict for all documents."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = write_job_table(spark, measure(documents).drop("text"), "measured")
    return judge(measured, fit_groups(spark, measured)).select(
        "doc_id", *(c for c in COUNTS), "base_failed", "kept", "distance")


def keep_good_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were.

    Rows without an id are judged like all others; rows with equal id and text share their fate.
    """
    measured = write_job_table(spark, measure(
        documents.select("lang", "source", "text", row_key().alias("row"))).drop("text"), "measured")
    return without_rows(documents, judge(measured, fit_groups(spark, measured)).where("not kept").select("row"))
