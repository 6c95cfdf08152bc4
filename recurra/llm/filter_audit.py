"""What each document filter removes, and what it would have removed in any other place.

Every filter keeps a table of the documents that fail it.  Documents that fail the same
filters fare alike in every order, so they are counted once; semi- and anti-joins of these
failure classes with the filters applied before then tell, for every order and step, which
failing documents were still there and which an earlier filter had already removed.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.text import table
from recurra.sources.sinks import write_job_table

# Conditions under which a document fails, by the filter's letter.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbols",
    "E": "doc_id > first_id",
}
COUNTS = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

_WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"
_LETTERS = "array_remove(split(%s, ''), '')"


def measure(documents: DataFrame) -> DataFrame:
    """Per document row a number, doc_id, part (the source) and what the filters ask for.

    first_id is the smallest doc_id with the same text.  Null texts and sources count as
    empty ones.  A row without an id is no copy of another.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                             F.coalesce("text", F.lit("")).alias("text"))
    measured = (texts.withColumn("row", F.monotonically_increasing_id())
                .withColumn("_words", F.expr(_WORDS))
                .withColumn("n_words", F.expr("cast(size(_words) as bigint)"))
                .withColumn("n_distinct", F.expr("cast(size(array_distinct(_words)) as bigint)"))
                .withColumn("n_capitals", F.expr("cast(regexp_count(text, '[A-Z]') as bigint)"))
                .withColumn("n_chars", F.expr("cast(char_length(text) as bigint)"))
                .withColumn("has_symbols", F.expr("text rlike '[#$%&*|]'"))
                .withColumn("digest", F.unhex(F.sha2("text", 256))).drop("_words", "text"))
    measured = write_job_table(documents.sparkSession, measured, "measured")
    shared = measured.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return measured.join(shared.drop("n"), "digest", "left").drop("digest")


def failing_documents(documents: DataFrame, filters: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Size of each part, and one table per filter of the rows that fail it (column filter)."""
    spark = documents.sparkSession
    measured = write_job_table(spark, measure(documents), "measured")
    failing = [write_job_table(spark, measured.where(condition).select("row", "doc_id", "part"), f"failing_{name}")
               .withColumn("filter", F.lit(name)) for name, condition in filters.items()]
    return measured.groupBy("part").agg(F.count("*").alias("total")), reduce(DataFrame.union, failing)


def _classes(failing: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and set of failed filters."""
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sets = failing.groupBy("row", "doc_id", "part").agg(F.array_join(F.sort_array(F.collect_set("filter")), "").alias("failed"))
    return sets.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def _steps(frame: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Each row once for every order of the filters and every step of it."""
    orders = ["".join(order) for order in permutations(filters)]
    return (frame.withColumn("filter_order", F.explode(F.lit(orders)))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
            .withColumn("filter", F.expr("substr(filter_order, step, 1)")))


def audit_filters(documents: DataFrame, labels: DataFrame, filters: dict[str, str] | None = None) -> DataFrame:
    """Counts for each part, order of the filters (filter_order) and step.

    kept: documents left after the step; removed: by this step; redundant: failing its
    filter but removed earlier; unique_fails: failing its filter alone; good_lost and
    toxic_lost: removed ones labelled good or toxic; shapley: what its filter removes, over
    all orders.  Repeated rows count one by one; a doc_id labelled twice is good or toxic if
    one label says so.  Steps that remove nothing are listed with zeros.
    """
    filters, spark = filters or FILTERS, documents.sparkSession
    sizes, failing = failing_documents(documents, filters)
    classes = write_job_table(spark, _classes(failing, labels), "failure_classes")

    fails = classes.select("failed").distinct().select("failed", F.explode(F.expr(_LETTERS % "failed")).alias("filter"))
    steps = _steps(spark.range(1), filters).drop("id")
    at = ["filter_order", "step", "failed"]
    here = steps.join(fails, "filter")
    before = steps.withColumn("filter", F.explode(F.expr(_LETTERS % "left(filter_order, step - 1)"))).join(fails, "filter")
    other = fails.select(F.col("failed").alias("_failed"), F.col("filter").alias("_other"))
    alone = fails.join(other, (F.col("failed") == F.col("_failed")) & (F.col("filter") != F.col("_other")), "left_anti")
    outcomes = [(here.join(before, at, "left_anti"), {"removed": "n", "good_lost": "good", "toxic_lost": "toxic"}),
                (here.join(before, at, "left_semi"), {"redundant": "n"}),
                (here.join(alone, ["failed", "filter"], "left_semi"), {"unique_fails": "n"})]
    told = reduce(DataFrame.union, (
        found.join(classes, "failed").select("part", "filter_order", "step", *(
            F.col(of[name]) if name in of else F.lit(0).cast("long").alias(name) for name in COUNTS))
        for found, of in outcomes)).toDF("part", "filter_order", "step", *COUNTS)
    told = told.groupBy("part", "filter_order", "step").agg(*(F.sum(name).alias(name) for name in COUNTS))

    every = _steps(sizes, filters).join(told, ["part", "filter_order", "step"], "left").fillna(0, COUNTS)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (every.withColumn("kept", F.col("total") - F.sum("removed").over(so_far))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", "kept", *COUNTS, "shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
