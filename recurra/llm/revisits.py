"""Full responses for web captures that only say "not modified".

A crawler that meets an unchanged page stores a revisit record: headers without a body.
Each revisit is resolved to the latest earlier full response for the same canonical URL,
if the validators agree, and takes over that response with the headers that such an answer
may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of the stored response that a "not modified" answer may replace.
UPDATED = ["age", "cache-control", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Host in lower case, without scheme, user, default port, fragment or final slash."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?@]*@)?([^/?]*)", 1))
    rest = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(host, ":(80|443)$", ""), F.regexp_replace(rest, "/$", ""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(F.map_entries(headers), lambda h: F.lower(h["key"]) == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Captures with the response each one stands for.

    ``captures`` has record_id, url, captured_at, kind ('response' or 'revisit'), status,
    headers (map of text) and digest.  Added are canonical, source_id (the record whose body
    counts: a response's own, a resolved revisit's earlier response), outcome and
    merged_headers, with names in lower case.  Outcomes: ``response``; ``resolved``;
    ``changed`` if an entity tag, digest or date that both records have differs;
    ``missing`` without an earlier complete and successful response, a URL or a time.

    One address may hold a large part of all captures.  Its captures are therefore searched
    day by day, and what each day ends with is carried to the next ones, one row a day.
    """
    order = ["captured_at", "record_id"]
    # Errors, partial content and the like are no bodies that a revisit could stand for.
    whole = F.col("status").between(200, 299) & (F.col("status") != 206)
    known = (F.col("canonical") != "") & F.col("captured_at").isNotNull()
    rows = (captures.select("record_id", "url", "captured_at", "kind", "status", "headers", "digest")
            .withColumn("canonical", F.coalesce(canonical_url(F.col("url")), F.lit("")))
            # Captures that cannot match get keys of their own.
            .withColumn("_key", F.when(known, F.col("canonical")).otherwise(
                F.concat(F.lit(" "), F.coalesce(F.col("record_id").cast("string"), F.lit("")))))
            .withColumn("_day", F.to_date("captured_at"))
            .withColumn("_full", F.when((F.col("kind") == "response") & known & whole,
                                        F.struct("captured_at", "record_id", "status", "headers", "digest"))))
    before = Window.partitionBy("_key", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_today", F.last("_full", ignorenulls=True).over(before))
    days = rows.groupBy("_key", "_day").agg(F.max_by("_full", F.when(
        F.col("_full").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier))
               .where("_carried is not null").select("_key", "_day", "_carried"))
    rows = rows.join(carried, ["_key", "_day"], "left").withColumn("_found", F.coalesce("_today", "_carried"))

    headers, stored = F.col("headers"), F.col("_found.headers")
    differs = F.coalesce(F.col("digest") != F.col("_found.digest"), F.lit(False))
    for name in ("etag", "last-modified"):
        differs = differs | F.coalesce(_header(headers, name) != _header(stored, name), F.lit(False))
    outcome = (F.when(F.col("kind") == "response", "response").when(F.col("_found").isNull(), "missing")
               .when(differs, "changed").otherwise("resolved"))
    lowered = lambda m: F.transform(F.coalesce(F.map_entries(m), F.array()),
                                    lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    fresh = F.filter(lowered(headers), lambda h: h["key"].isin(UPDATED))
    names = F.transform(fresh, lambda h: h["key"])
    merged = F.concat(F.filter(lowered(stored), lambda h: ~F.array_contains(names, h["key"])), fresh)
    chosen = F.when(F.col("outcome") == "resolved", merged).otherwise(lowered(headers))
    # The first of headers that differ only in case counts.
    single = F.filter(chosen, lambda h, i: F.array_position(F.transform(chosen, lambda x: x["key"]), h["key"]) == i + 1)
    return (rows.withColumn("outcome", outcome)
            .withColumn("source_id", F.when(F.col("outcome") == "response", F.col("record_id"))
                        .when(F.col("outcome") == "resolved", F.col("_found.record_id")))
            .withColumn("status", F.when(F.col("outcome") == "resolved", F.col("_found.status")).otherwise(F.col("status")))
            .withColumn("merged_headers", F.map_from_entries(single))
            .select("record_id", "url", "canonical", "captured_at", "kind", "status", "digest", "outcome",
                    "source_id", "merged_headers"))
