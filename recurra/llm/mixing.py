"""Mixing documents so that the tokens of each domain reach target shares.

A document belongs to every domain to some degree: a naive Bayes classifier, learned from
the labelled documents, gives the odds.  Each document then gets a rate, the times it is
to be read, such that the expected tokens of all domains come closest to their targets in
least squares.  Projected gradient steps find the rates, and no rate falls below zero.
Documents with nearly the same odds share a rate, so the corpus is summed up once, by cells
of the odds, and the steps work on these exact sums.  Everything here is a DataFrame
expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.text import row_key, table, without_rows
from recurra.operators.enrich import sized_broadcast
from recurra.sources.sinks import write_job_table

# Share of the mixed tokens that each domain is to have.
TARGETS = {"clean": 0.9, "poor": 0.1, "toxic": 0.0}
# The domain whose tokens are kept as they are; the others are mixed to it.
ANCHOR = "clean"

# Hashed words and word starts, and the letters of a start.
FEATURES = 131072
START = 4
# Most labelled documents of a domain that the classifier learns from; rarer domains give all.
LABELLED = 300_000
# Standard deviations by which a count must differ from the expected one to tell anything.
SURE = 4.0
# Log ratio that a word must exceed: weaker ones are many in long texts and speak for their subject.
LEAST_RATIO = math.log(2)

# Cells that each domain's odds are cut into; documents in the same ones share a rate.
CELLS = 50
STEPS = 60
STEPS_PER_TABLE = 5
# Share of all tokens that a last step still moves.
TOLERANCE = 0.0002

_WORDS = r"""filter(split(regexp_replace(lower(coalesce(text, '')), '([!#*$%&|<>]+)', ' $1 '), '\\s+'), w -> w <> '')"""
_PLACE = f"cast(pmod(xxhash64(%s), {FEATURES}) as int)"


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Columns doc_id and domain; rows without a quality label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").otherwise("poor")
    return labels.where("doc_id is not null and quality is not null").select("doc_id", domain.alias("domain"))


def sampled_labels(labelled: DataFrame, most: int = LABELLED) -> DataFrame:
    """About ``most`` labelled documents of each domain, drawn by a hash of doc_id."""
    sizes = labelled.groupBy("domain").agg(F.count("*").alias("_n"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(1 << 30)) * F.col("_n") < F.lit(float(most << 30))
    return labelled.join(F.broadcast(sizes), "domain").where(drawn).select("doc_id", "domain")


def with_places(documents: DataFrame) -> DataFrame:
    """Replace text by n_tokens (words and runs of symbols) and places, its hashed words and their starts.

    The starts tell a word's kin: a language that inflects or joins its words has few of
    each form.  A place counts once per document: the subject of a long text, which repeats
    its words, would else pass for a mark of the text's domain.
    """
    places = [F.expr(f"transform(_words, w -> {_PLACE % part})") for part in ("w", f"left(w, {START})")]
    return (documents.withColumn("_words", F.expr(_WORDS))
            .withColumn("n_tokens", F.size("_words").cast("long"))
            .withColumn("places", F.array_distinct(F.concat(*places))).drop("_words", "text"))


def _weight(n: float, expected: float) -> float:
    """Log ratio of a count to the expected one, moved towards zero the weaker or less sure it is."""
    if not expected:
        return 0.0
    surprise = math.sqrt(max(0.0, 2 * ((n * math.log(n / expected) if n else 0.0) - n + expected)))
    if surprise <= SURE:
        return 0.0
    ratio = math.log((n + 1) / (expected + 1))
    return math.copysign(max(0.0, min(abs(ratio) - LEAST_RATIO, abs(ratio) * (1 - SURE / surprise))), ratio)


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[list[float], dict[int, list[float]]]:
    """Log odds of each domain for a text without any telling word, and its weights by telling place.

    ``documents`` has doc_id, lang and places.  The labelled ones are few enough to be
    broadcast (see ``sampled_labels``), so the places of the others stay put.  What a domain
    is expected to hold is reckoned language by language, so that the words of a language
    with many toxic texts don't pass for toxic; what reaches the driver is two numbers per
    domain and place.  The marks of a domain count by their absence too.
    """
    # Place -1 stands for the document itself.
    held = documents.join(sized_broadcast(labelled), "doc_id").select(
        F.coalesce("lang", F.lit("")).alias("lang"), "domain", F.explode(F.array_append("places", F.lit(-1))).alias("place"))
    counted = write_job_table(documents.sparkSession, held.groupBy("lang", "place").agg(
        *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains))), "domain_counts")
    every = reduce(Column.__add__, (F.col(f"n{i}") for i in range(len(domains))))
    shares = counted.where("place = -1").select("lang", *((F.try_divide(f"n{i}", every)).alias(f"s{i}") for i in range(len(domains))))
    rows = counted.join(F.broadcast(shares), "lang").groupBy("place").agg(
        *(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(domains))),
        *(F.coalesce(F.sum(every * F.col(f"s{i}")), F.lit(0.0)).alias(f"e{i}") for i in range(len(domains))))
    # Only places whose count is surprising in some domain have a weight.
    surprising = reduce(Column.__or__, (
        F.coalesce(F.col(f"n{i}") * F.ln(F.try_divide(f"n{i}", f"e{i}")), F.lit(0.0)) - F.col(f"n{i}") + F.col(f"e{i}") >= SURE * SURE / 2
        for i in range(len(domains))))
    rows = rows.where((F.col("place") == -1) | surprising).collect()
    labelled_texts = next((row for row in rows if row.place == -1), None)
    sizes = [labelled_texts[f"n{i}"] if labelled_texts else 0 for i in range(len(domains))]
    whole = max(1, sum(sizes))
    # Only a domain without any labelled document has no odds.
    told = {i: n for i, n in enumerate(sizes) if n} or dict.fromkeys(range(len(domains)), 1)
    starts, weights = [], {}
    for i in range(len(domains)):
        start = math.log(told[i] / sum(told.values())) if i in told else -1e9
        for row in rows:
            weight = _weight(row[f"n{i}"], row[f"e{i}"]) if row.place >= 0 else 0.0
            if weight > 0:
                usual = min(0.99, sum(row[f"n{j}"] for j in range(len(domains))) / whole)
                absent = math.log((1 - min(0.99, usual * math.exp(weight))) / (1 - usual))
                start, weight = start + absent, weight - absent
            if weight:
                weights.setdefault(row.place, [0.0] * len(domains))[i] = weight
        starts.append(start)
    return starts, weights


def with_membership(documents: DataFrame, starts: list[float], weights: dict[int, list[float]]) -> DataFrame:
    """Replace places by p0, p1, ..., the odds of each domain."""
    # Constant text that Spark turns into an array once, when it plans the query.
    constant = lambda values, kind: f"cast(split('{','.join(values)}', ',') as array<{kind}>)"
    # Slot 0 is that of all places that tell nothing.
    slots = dict(zip(weights, range(1, len(weights) + 1)))
    slot_of = constant((str(slots.get(place, 0)) for place in range(FEATURES)), "int")
    folded = [constant(("0", *(f"{found[i]:.3g}" for found in weights.values())), "double") for i in range(len(starts))]
    start = ", ".join(f"'s{i}', cast({at} as double)" for i, at in enumerate(starts))
    step = ", ".join(f"'s{i}', a.s{i} + get({found}, w)" for i, found in enumerate(folded))
    scored = documents.withColumn("_s", F.expr(
        f"aggregate(filter(transform(places, p -> get({slot_of}, p)), w -> w > 0), named_struct({start}), (a, w) -> named_struct({step}))"))
    scores = [F.col(f"_s.s{i}") for i in range(len(starts))]
    best = F.greatest(*scores)
    odds = [F.exp(s - best) for s in scores]
    return scored.withColumns({f"p{i}": o / reduce(Column.__add__, odds) for i, o in enumerate(odds)}).drop("places", "_s")


def fit_rates(members: DataFrame, targets: dict[str, float], anchor: str = ANCHOR) -> tuple[DataFrame, list[dict]]:
    """Add rate to documents with n_tokens and p0, p1, ..., and tell each domain's totals.

    A residual counts in proportion to what its domain holds.  The odds of a cell sum to
    one, so steps of length one then never overshoot.
    """
    spark, domains = members.sparkSession, list(targets)
    odds = [F.col(f"p{i}") for i in range(len(domains))]
    members = members.withColumn("_cell", F.xxhash64(*(F.round(p * CELLS).cast("int") for p in odds)))
    sums = [F.sum(F.col("n_tokens") * p) for p in odds]
    cells = write_job_table(spark, members.groupBy("_cell").agg(
        *(s.alias(f"t{i}") for i, s in enumerate(sums)),
        *(F.coalesce(F.try_divide(s, F.sum("n_tokens")), F.avg(p)).alias(f"m{i}")
          for i, (s, p) in enumerate(zip(sums, odds)))).repartition(1), "cells")
    totals = [F.coalesce(F.sum(F.col(f"t{i}") * F.col("rate")), F.lit(0.0)) for i in range(len(domains))]
    rated, held, reached, wanted = cells.withColumn("rate", F.lit(1.0)), None, None, None
    for step in range(STEPS + 1):
        before, reached = reached, list(rated.agg(*(t.alias(f"r{i}") for i, t in enumerate(totals))).first())
        if held is None:
            held = reached
            whole = held[domains.index(anchor)] / targets[anchor]
            wanted = [whole * share for share in targets.values()]
        # Targets that no rates can reach end where the totals settle.
        if step == STEPS or before and max(abs(r - b) for r, b in zip(reached, before)) <= TOLERANCE * max(whole, 1.0):
            break
        slope = reduce(Column.__add__, (F.col(f"m{i}") * float((r - w) / max(h, 1.0))
                                        for i, (r, w, h) in enumerate(zip(reached, wanted, held))))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        if step % STEPS_PER_TABLE == STEPS_PER_TABLE - 1:
            rated = write_job_table(spark, rated, "rates")
    rates = write_job_table(spark, rated.select("_cell", "rate"), "rates")
    return members.join(rates, "_cell").drop("_cell"), [
        {"domain": d, "held": h, "wanted": w, "reached": r} for d, h, w, r in zip(domains, held, wanted, reached)]


def _rated(documents: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Columns doc_id, row (the row key), n_tokens, p0, p1, ... and rate.

    What each domain held, was to have and reached is written to the job table mixed_totals.
    """
    spark = documents.sparkSession
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    placed = write_job_table(spark, with_places(
        documents.select("doc_id", row_key().alias("row"), lang.alias("lang"), "text")), "places")
    labelled = write_job_table(spark, sampled_labels(labelled_domains(labels)), "labelled")
    starts, weights = learn_domains(placed, labelled, list(targets))
    members = write_job_table(spark, with_membership(placed.drop("lang"), starts, weights), "memberships")
    rated, told = fit_rates(members, targets)
    write_job_table(spark, spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in row.items())) for row in told)))), "mixed_totals")
    return rated


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, p_<domain> and rate.

    A null or empty text has no tokens and the odds of the labels.  Repeated rows and rows
    without an id are rated one by one.
    """
    targets = targets or TARGETS
    return _rated(documents, labels, targets).select(
        "doc_id", "n_tokens", *(F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(targets)), "rate")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents."""
    return mix(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def repeat_by_rate(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document as many times as its rate says.

    The part of a rate behind the point is the chance of one more time, drawn by a hash of
    the row, so that the totals come out as fitted.
    """
    chance = F.pmod(F.xxhash64("row", F.lit("times")), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("rate") + chance).cast("int")
    # Most documents are read once and need no row here.
    other = write_job_table(documents.sparkSession, _rated(documents, labels, TARGETS).select(
        "row", times.alias("times")).where("times <> 1").distinct(), "times")
    more = sized_broadcast(other.where("times > 1"))
    again = documents.join(more, row_key() == more["row"]).withColumn(
        "_time", F.explode(F.sequence(F.lit(1), more["times"]))).select(*(documents[c] for c in documents.columns))
    return without_rows(documents, other.select("row")).union(again)
