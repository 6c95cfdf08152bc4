"""Industry classification jobs.

The industry code table holds two editions of a code tree (code -> parent code).
``industry_sectors`` resolves each code's top-level sector with four bounded
parent hops, as the billing and ARR facts need; ``industry_ancestors`` walks the
whole chain; the remaining jobs compare the two editions.

The tree is a small, fixed-size dimension, but every step is still a Spark join:
the hops are left self-joins against a broadcast copy of the deduplicated nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.enrich import sized_broadcast
from recurra.sources.tables import load_table

NEW_EDITION = "2022"
OLD_EDITION = "2017"
SECTOR_HOPS = 4


def edition_nodes(codes: DataFrame, edition_pattern: str) -> DataFrame:
    """Nodes of the editions whose official name contains ``edition_pattern``.

    A code issued several times keeps the row with the highest classification id.
    """
    rows = codes.where(F.col("classification_official_name").contains(edition_pattern))
    best = (rows.groupBy("classification_code")
            .agg(F.max_by(F.struct("classification_title", "parent_classification_code"),
                          "classification_id").alias("n")))
    return best.select(F.col("classification_code").alias("code"),
                       F.col("n.classification_title").alias("title"),
                       F.col("n.parent_classification_code").alias("parent"))


def resolve_sectors(nodes: DataFrame, hops: int = SECTOR_HOPS) -> DataFrame:
    """Top-level sector of each node within ``hops`` parent hops.

    The highest ancestor found is the sector and a root is its own sector.  When a
    parent code has no row, that dangling code is the sector code and the title
    comes from the last node found.
    """
    lookup = sized_broadcast(nodes.select(F.col("code").alias("_c"), F.col("title").alias("_t"),
                                          F.col("parent").alias("_p")))
    cur = nodes.select("code", "title", F.col("code").alias("s_code"), F.col("title").alias("s_title"),
                       F.col("parent").alias("next"), F.lit(True).alias("open"))
    for _ in range(hops):
        j = cur.join(lookup, cur["next"] == lookup["_c"], "left")
        can_walk = F.col("open") & F.col("next").isNotNull()
        found = can_walk & F.col("_c").isNotNull()
        dangling = can_walk & F.col("_c").isNull()
        cur = j.select(
            "code", "title",
            F.when(found, F.col("_c")).when(dangling, F.col("next")).otherwise(F.col("s_code"))
            .alias("s_code"),
            F.when(found, F.col("_t")).otherwise(F.col("s_title")).alias("s_title"),
            F.when(found, F.col("_p")).alias("next"),
            found.alias("open"),
        )
    return cur.select(
        F.col("code").alias("naics_code"), F.col("title").alias("naics_title"),
        F.col("s_code").alias("sector_code"), F.col("s_title").alias("sector_title"),
        F.concat_ws(" - ", "s_code", "s_title").alias("naics_sector"))


def industry_sectors_from(codes: DataFrame, edition_pattern: str = NEW_EDITION) -> DataFrame:
    return resolve_sectors(edition_nodes(codes, edition_pattern))


def industry_sectors(spark: SparkSession, root: str, edition_pattern: str = NEW_EDITION
                     ) -> DataFrame:
    """One row per industry code of the chosen edition with its top-level sector."""
    return industry_sectors_from(load_table(spark, root, "industry_codes"), edition_pattern)


def industry_ancestors(spark: SparkSession, root: str, edition_pattern: str = NEW_EDITION
                       ) -> DataFrame:
    """Every code with each ancestor and its distance, walking until the chain ends.

    Each round joins the current frontier to the nodes; pairs already found are
    removed with an anti-join, so a cycle stops at its first repeat.  Rounds run
    until a frontier is empty, which takes as many rounds as the tree is deep.
    """
    nodes = edition_nodes(load_table(spark, root, "industry_codes"), edition_pattern)
    nodes = nodes.cache()
    lookup = sized_broadcast(nodes.select(F.col("code").alias("_c"), F.col("title").alias("_t"),
                                          F.col("parent").alias("_p")))
    found = nodes.select("code", F.col("code").alias("ancestor_code"), F.lit(0).alias("depth"),
                         F.col("title").alias("ancestor_title"), F.col("parent").alias("next"))
    frontier = found
    depth = 0
    while True:
        depth += 1
        step = (frontier.where(F.col("next").isNotNull())
                .join(lookup, F.col("next") == lookup["_c"], "left")
                .select("code", F.col("next").alias("ancestor_code"), F.lit(depth).alias("depth"),
                        F.col("_t").alias("ancestor_title"), F.col("_p").alias("next")))
        step = step.join(found.select("code", "ancestor_code"), ["code", "ancestor_code"],
                         "left_anti").cache()
        if step.isEmpty():
            break
        found = found.unionByName(step)
        frontier = step
    return found.drop("next")


def industry_edition_missing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes present in one edition and missing from the other, with their titles."""
    codes = load_table(spark, root, "industry_codes")
    old = edition_nodes(codes, OLD_EDITION).select("code", F.col("title").alias("old_title"))
    new = edition_nodes(codes, NEW_EDITION).select("code", F.col("title").alias("new_title"))
    j = old.join(new, "code", "full")
    return (j.where(F.col("old_title").isNull() | F.col("new_title").isNull())
            .select(F.col("code").alias("classification_code"),
                    F.when(F.col("new_title").isNull(), "old_only").otherwise("new_only")
                    .alias("side"),
                    F.coalesce("old_title", "new_title").alias("classification_title")))


def industry_sector_diff(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose title or sector differs between the two editions' mappings."""
    codes = load_table(spark, root, "industry_codes")
    cols = ["naics_title", "sector_code", "sector_title"]
    old = industry_sectors_from(codes, OLD_EDITION).select(
        "naics_code", *[F.col(c).alias(f"old_{c}") for c in cols])
    new = industry_sectors_from(codes, NEW_EDITION).select(
        "naics_code", *[F.col(c).alias(f"new_{c}") for c in cols])
    j = old.join(new, "naics_code")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"),
                 F.col(f"new_{c}").alias("new_value")) for c in cols]))
    return (j.select("naics_code", pairs.alias("p"))
            .select("naics_code", "p.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


INDUSTRY_SECTORS_SQL = """
with n as (
  select classification_code as code, classification_title as title,
         parent_classification_code as parent
  from industry_codes where classification_official_name like '%2022%'
  qualify row_number() over (partition by classification_code
                             order by classification_id desc) = 1
)
select n0.code as naics_code, n0.title as naics_title,
  case
    when n0.parent is null then n0.code
    when n1.code is null then n0.parent
    when n1.parent is null then n1.code
    when n2.code is null then n1.parent
    when n2.parent is null then n2.code
    when n3.code is null then n2.parent
    when n3.parent is null then n3.code
    when n4.code is null then n3.parent
    else n4.code end as sector_code,
  case
    when n0.parent is null then n0.title
    when n1.code is null then n0.title
    when n1.parent is null then n1.title
    when n2.code is null then n1.title
    when n2.parent is null then n2.title
    when n3.code is null then n2.title
    when n3.parent is null then n3.title
    when n4.code is null then n3.title
    else n4.title end as sector_title
from n n0
left join n n1 on n1.code = n0.parent
left join n n2 on n2.code = n1.parent
left join n n3 on n3.code = n2.parent
left join n n4 on n4.code = n3.parent
"""

INDUSTRY_SECTORS_SQL = f"""
select naics_code, naics_title, sector_code, sector_title,
       sector_code || ' - ' || sector_title as naics_sector
from ({INDUSTRY_SECTORS_SQL})
"""


def _sectors_sql(edition: str) -> str:
    return INDUSTRY_SECTORS_SQL.replace("'%2022%'", f"'%{edition}%'")


INDUSTRY_ANCESTORS_SQL = """
with recursive n as (
  select classification_code as code, classification_title as title,
         parent_classification_code as parent
  from industry_codes where classification_official_name like '%2022%'
  qualify row_number() over (partition by classification_code
                             order by classification_id desc) = 1
), walk(code, ancestor_code, depth, ancestor_title, nxt, seen) as (
  select code, code, 0, title, parent, [code] from n
  union all
  select w.code, w.nxt, w.depth + 1, p.title, p.parent, list_append(w.seen, w.nxt)
  from walk w left join n p on p.code = w.nxt
  where w.nxt is not null and not list_contains(w.seen, w.nxt)
)
select code, ancestor_code, depth, ancestor_title from walk
"""

INDUSTRY_EDITION_MISSING_CODES_SQL = """
with o as (select classification_code c, arg_max(classification_title, classification_id) t
           from industry_codes where classification_official_name like '%2017%' group by 1),
     w as (select classification_code c, arg_max(classification_title, classification_id) t
           from industry_codes where classification_official_name like '%2022%' group by 1)
select o.c as classification_code, 'old_only' as side, o.t as classification_title
from o where o.c not in (select c from w)
union all
select w.c, 'new_only', w.t from w where w.c not in (select c from o)
"""

INDUSTRY_SECTOR_DIFF_SQL = f"""
with o as ({_sectors_sql('2017')}), w as ({_sectors_sql('2022')}),
j as (select o.naics_code,
        o.naics_title ot, w.naics_title nt, o.sector_code oc, w.sector_code nc,
        o.sector_title ost, w.sector_title nst
      from o join w on o.naics_code = w.naics_code)
select naics_code, 'naics_title' column_name, ot old_value, nt new_value from j
  where ot is distinct from nt
union all select naics_code, 'sector_code', oc, nc from j where oc is distinct from nc
union all select naics_code, 'sector_title', ost, nst from j where ost is distinct from nst
"""
