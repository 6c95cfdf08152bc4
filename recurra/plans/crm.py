"""CRM invoice lookup: one unambiguous CRM row per invoice number.

Opportunities and bookings cite invoices as free text.  Junk lists are dropped,
each list is normalized, the two deduplicated sources are full-joined on the
normalized list (opportunity values win), and only then are lists split into
invoice tokens.  A token cited more than once is ambiguous and all its copies
go.  The ambiguity test is one hash aggregate on the token: a kept token has
exactly one row, so ``max`` of each attribute is that row's value and no join
back is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.columns import blank_to_null, contains_any, is_blank
from recurra.operators.contracts import effective_close_date
from recurra.plans.lines import (INVOICE_KEY, LINE_IDENTITY, current_ledger, type_staging,
                                 typed_lines, with_invoice_key, with_lines)
from recurra.sources.sinks import write_job_table
from recurra.sources.tables import load_table

# Words that mark an invoice list as a note rather than invoice numbers.
JUNK_WORDS = ("pending", "incorrect", "cancel", "renew", "decline", "complete")
# Tokens of this many characters or fewer are not invoice numbers.
MIN_TOKEN_CHARS = 6
# Location renames applied to CRM owner locations.
LOCATION_RENAMES = {"India": "Bangalore"}
DEFAULT_SEGMENT = "Core"


def is_junk(lst) -> object:
    return lst.isNull() | contains_any(lst, JUNK_WORDS)


def normalize_list(lst) -> object:
    """Spaces become '/', then '///' becomes '/'."""
    return F.replace(F.replace(lst, F.lit(" "), F.lit("/")), F.lit("///"), F.lit("/"))


def split_tokens(lst) -> object:
    """Array of trimmed tokens of a normalized list."""
    return F.transform(F.split(lst, "/"), lambda t: F.trim(t))


def merged_references(opps: DataFrame, bookings: DataFrame) -> DataFrame:
    """Full join of the cleaned, deduplicated sources on the normalized list."""
    o = (opps.where(~is_junk(F.col("invoice_list")))
         .select(normalize_list(F.col("invoice_list")).alias("lst"), "closedate",
                 F.col("segment").alias("o_segment"), "account_name").distinct())
    b = (bookings.where(~is_junk(F.col("invoice_list")))
         .select(normalize_list(F.col("invoice_list")).alias("lst"), "owner_location",
                 F.col("segment").alias("b_segment")).distinct())
    j = o.join(b, "lst", "full")
    return j.select("lst", "closedate", "owner_location",
                    F.coalesce("o_segment", "b_segment").alias("segment"), "account_name")


def invoice_tokens(merged: DataFrame) -> DataFrame:
    """One row per token of each merged row (tokens of any length)."""
    return merged.select("*", F.explode(split_tokens(F.col("lst"))).alias("invoice_no"))


def crm_lookup_from(opps: DataFrame, bookings: DataFrame) -> DataFrame:
    toks = invoice_tokens(merged_references(opps, bookings)).where(
        F.length("invoice_no") >= MIN_TOKEN_CHARS)
    grouped = (toks.groupBy("invoice_no")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("closedate").alias("crm_closedate"),
                    F.max("owner_location").alias("_loc"), F.max("segment").alias("_seg"),
                    F.max("account_name").alias("_acct"))
               .where(F.col("_n") == 1))
    loc = F.col("_loc")
    for old, new in LOCATION_RENAMES.items():
        loc = F.when(loc == old, F.lit(new)).otherwise(loc)
    return grouped.select(
        "invoice_no", "crm_closedate", blank_to_null(loc).alias("crm_location"),
        F.when(is_blank("_seg"), F.lit(DEFAULT_SEGMENT)).otherwise(F.col("_seg")).alias("crm_segment"),
        blank_to_null("_acct").alias("crm_account_name"))


def crm_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One unambiguous CRM row per invoice number."""
    return crm_lookup_from(load_table(spark, root, "crm_opportunities"),
                           load_table(spark, root, "crm_bookings"))


def crm_invoice_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The lookup of CRM rows by invoice number; what it drops is written as a table."""
    crm_junk_references(spark, root)
    return crm_lookup(spark, root)


def junk_references(opps: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every reference the lookup drops, with the reason and where it came from."""
    parts = []
    for name, df in (("crm_opportunities", opps), ("crm_bookings", bookings)):
        lst = F.col("invoice_list")
        parts.append(df.where(lst.isNull()).select(
            F.lit(name).alias("source"), F.lit("null").alias("reason"),
            F.lit(None).cast("string").alias("value"), F.lit(1).cast("long").alias("occurrences")))
        parts.append(df.where(lst.isNotNull() & is_junk(lst)).select(
            F.lit(name).alias("source"), F.lit("junk").alias("reason"), lst.alias("value"),
            F.lit(1).cast("long").alias("occurrences")))
        clean = df.where(~is_junk(lst)).select(normalize_list(lst).alias("lst")).distinct()
        parts.append(clean.select(F.explode(split_tokens(F.col("lst"))).alias("value"))
                     .where(F.length("value") < MIN_TOKEN_CHARS)
                     .select(F.lit(name).alias("source"), F.lit("short").alias("reason"), "value",
                             F.lit(1).cast("long").alias("occurrences")))
    toks = invoice_tokens(merged_references(opps, bookings)).where(
        F.length("invoice_no") >= MIN_TOKEN_CHARS)
    parts.append(toks.groupBy(F.col("invoice_no").alias("value"))
                 .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
                 .select(F.lit("merged").alias("source"), F.lit("ambiguous").alias("reason"),
                         "value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crm_junk_references(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of dropped CRM invoice references, written as a table."""
    q = junk_references(load_table(spark, root, "crm_opportunities"),
                        load_table(spark, root, "crm_bookings"))
    return write_job_table(spark, q, "crm_junk_references")


def join_crm(lines: DataFrame, crm: DataFrame, tie: tuple[str, ...] = LINE_IDENTITY
             ) -> DataFrame:
    """Left-join CRM attributes on the exact invoice number.

    The join runs on the shared invoice key (``with_invoice_key``): blank invoice
    numbers get a private key, and a short number simply finds no CRM token.  A
    key column already on ``lines`` is kept for the next per-invoice join.
    """
    had_key = INVOICE_KEY in lines.columns
    keyed = with_invoice_key(lines, tie)
    out = keyed.join(crm, keyed[INVOICE_KEY] == crm["invoice_no"], "left").drop("invoice_no")
    return out if had_key else out.drop(INVOICE_KEY)


def is_direct_line(customercategory="customercategory", type_="type"):
    cc, t = F.col(customercategory), F.col(type_)
    return F.coalesce(cc != "Marketplace", F.lit(True)) & (t != "Cash Sale")


def effective_close_dates(spark: SparkSession, root: str) -> DataFrame:
    """Close date used for each line: the CRM date for direct lines unless missing or earlier."""
    lines = join_crm(typed_lines(spark, root), crm_lookup(spark, root))
    return lines.select("transaction_id", "lineid", "date", "crm_closedate",
                        effective_close_date("date", "crm_closedate", is_direct_line())
                        .alias("effective_close_date"))


def booking_billing_match(spark: SparkSession, root: str) -> DataFrame:
    """Each booking with what was billed on the invoices it cites.

    Invoices are summed before they meet the references, so no ledger line counts twice for a
    booking.  An invoice that several bookings cite marks all of them as shared; each shows
    the whole billed amount.
    """
    bookings = load_table(spark, root, "crm_bookings").select("booking_id", "amount_usd", "invoice_list")
    tokens = F.array_distinct(F.filter(split_tokens(normalize_list(F.col("invoice_list"))), lambda t: F.length(t) >= MIN_TOKEN_CHARS))
    cited = bookings.select("booking_id", F.explode(F.when(~is_junk(F.col("invoice_list")), tokens)).alias("invoice_no"))
    billed = (type_staging(current_ledger(spark, root)).groupBy(F.col("invoiceno").alias("invoice_no"))
              .agg(F.sum("amount_usd").alias("_billed")))
    citations = cited.groupBy("invoice_no").agg(F.count("*").alias("_bookings"))
    # Only cited invoices go on, each once, with the number of bookings that cite it.
    found = cited.join(citations.join(billed, "invoice_no", "left"), "invoice_no").groupBy("booking_id").agg(
        F.count("*").cast("int").alias("_cited"), F.count("_billed").cast("int").alias("_found"),
        F.sum("_billed").cast("decimal(38,2)").alias("billed_usd"),
        F.max(F.col("_billed").isNotNull() & (F.col("_bookings") > 1)).alias("_shared"))
    out = bookings.join(found, "booking_id", "left").withColumns({
        "cited_invoices": F.coalesce("_cited", F.lit(0)), "invoices_found": F.coalesce("_found", F.lit(0))})
    status = (F.when(F.col("cited_invoices") == 0, "No reference").when(F.col("invoices_found") == 0, "Not billed")
              .when(F.col("invoices_found") < F.col("cited_invoices"), "Partly found").otherwise("Billed"))
    return out.select("booking_id", "amount_usd", "cited_invoices", "invoices_found", "billed_usd",
                      (F.col("amount_usd") - F.col("billed_usd")).cast("decimal(38,2)").alias("difference_usd"),
                      F.coalesce("_shared", F.lit(False)).alias("shared"), status.alias("status"))


# -- reference SQL ---------------------------------------------------------------------------

_JUNK_SQL = " or ".join(f"invoice_list ilike '%{w}%'" for w in JUNK_WORDS)

_CRM_TOKENS_SQL = f"""
o as (select distinct replace(replace(invoice_list, ' ', '/'), '///', '/') lst, closedate, segment,
        account_name from crm_opportunities where invoice_list is not null and not ({_JUNK_SQL})),
b as (select distinct replace(replace(invoice_list, ' ', '/'), '///', '/') lst, owner_location,
        segment from crm_bookings where invoice_list is not null and not ({_JUNK_SQL})),
m as (select coalesce(o.lst, b.lst) lst, o.closedate, b.owner_location,
        coalesce(o.segment, b.segment) segment, o.account_name
      from o full join b on o.lst = b.lst),
t as (select m.*, trim(unnest(string_split(lst, '/'))) invoice_no from m),
k as (select * from t where length(invoice_no) >= {MIN_TOKEN_CHARS})
"""

CRM_INVOICE_LOOKUP_SQL = f"""
with {_CRM_TOKENS_SQL},
u as (select * from k qualify count(*) over (partition by invoice_no) = 1)
select invoice_no, closedate crm_closedate,
  case when trim(owner_location) = '' then null when owner_location = 'India' then 'Bangalore'
       else owner_location end crm_location,
  case when segment is null or trim(segment) = '' then 'Core' else segment end crm_segment,
  case when trim(account_name) = '' then null else account_name end crm_account_name
from u
"""

CRM_JUNK_REFERENCES_SQL = f"""
with {_CRM_TOKENS_SQL},
src as (select 'crm_opportunities' s, invoice_list from crm_opportunities
        union all select 'crm_bookings', invoice_list from crm_bookings),
cl as (select distinct s, replace(replace(invoice_list, ' ', '/'), '///', '/') lst from src
       where invoice_list is not null and not ({_JUNK_SQL})),
sh as (select s, trim(unnest(string_split(lst, '/'))) v from cl)
select s source, 'null' reason, null::varchar value, 1::bigint occurrences from src
  where invoice_list is null
union all select s, 'junk', invoice_list, 1 from src where invoice_list is not null and ({_JUNK_SQL})
union all select s, 'short', v, 1 from sh where length(v) < {MIN_TOKEN_CHARS}
union all select 'merged', 'ambiguous', invoice_no, count(*) from k group by invoice_no
  having count(*) > 1
"""

EFFECTIVE_CLOSE_DATES_SQL = with_lines(f"""
, {_CRM_TOKENS_SQL},
crm as (select invoice_no, closedate crm_closedate from k
        qualify count(*) over (partition by invoice_no) = 1)
select l.transaction_id, l.lineid, l.date, c.crm_closedate,
  case when coalesce(l.customercategory <> 'Marketplace', true) and l.type <> 'Cash Sale'
            and c.crm_closedate is not null
            and date_trunc('quarter', c.crm_closedate) >= date_trunc('quarter', l.date)
       then c.crm_closedate else l.date end effective_close_date
from transaction_lines l left join crm c on c.invoice_no = l.invoiceno
""")

BOOKING_BILLING_MATCH_SQL = with_lines(f"""
, listed as (select booking_id, trim(unnest(string_split(replace(replace(invoice_list, ' ', '/'), '///', '/'), '/'))) invoice_no
             from crm_bookings where not ({_JUNK_SQL})),
cited as (select distinct * from listed where length(invoice_no) >= {MIN_TOKEN_CHARS}),
found as (select distinct booking_id, invoice_no from cited join transaction_lines on invoiceno = invoice_no),
counted as (
  select b.booking_id, b.amount_usd, (select count(*) from cited c where c.booking_id = b.booking_id)::int cited_invoices,
    (select count(*) from found f where f.booking_id = b.booking_id)::int invoices_found,
    (select sum(l.amount_usd)::decimal(38,2) from transaction_lines l join found f on f.invoice_no = l.invoiceno
     where f.booking_id = b.booking_id) billed_usd,
    exists (select 1 from found f join cited o on o.invoice_no = f.invoice_no and o.booking_id <> f.booking_id
            where f.booking_id = b.booking_id) shared
  from crm_bookings b)
select booking_id, amount_usd, cited_invoices, invoices_found, billed_usd, (amount_usd - billed_usd)::decimal(38,2) difference_usd, shared,
  case when cited_invoices = 0 then 'No reference' when invoices_found = 0 then 'Not billed'
    when invoices_found < cited_invoices then 'Partly found' else 'Billed' end status
from counted
""")
