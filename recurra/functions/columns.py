"""Column helpers shared by the jobs.

All helpers return Spark Columns built from built-in functions, so they stay
inside whole-stage code generation.  ANSI mode is assumed: divisions are guarded
and text is parsed with ``try_*`` functions where bad input must not fail a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text formats accepted for contract dates: ISO and US month/day/year.
LENIENT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")

# Scale used to turn double money ratios into exact integer units before summing.
UNITS_PER_DOLLAR = 1_000_000


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, or 0 when ``den`` is 0; nulls propagate."""
    n, d = col(num), col(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def annualize(amount: ColumnOrName, days: ColumnOrName) -> Column:
    """``amount / days * 365`` in doubles, 0 for a zero-day term."""
    a, d = col(amount), col(days)
    return F.when(d == 0, F.lit(0.0)).otherwise(a.cast("double") / d.cast("double") * 365.0)


def lenient_date(text: ColumnOrName) -> Column:
    """Parse ISO or US dates; anything else (blank, 'N/A', impossible dates) is null."""
    t = col(text)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in LENIENT_DATE_FORMATS])


def is_blank(c: ColumnOrName) -> Column:
    """True for null or whitespace-only text."""
    x = col(c)
    return x.isNull() | (F.trim(x) == "")


def blank_to_null(c: ColumnOrName) -> Column:
    x = col(c)
    return F.when(F.trim(x) == "", F.lit(None).cast("string")).otherwise(x)


def fill_blanks(c: ColumnOrName, policy: str = "na", blank_label: str = "N/A",
                null_label: str = "N/A") -> Column:
    """Sentinels for missing text, by policy.

    ``na``: blank or null become ``blank_label``; ``sentinels``: blank becomes
    ``blank_label`` and null ``null_label``; ``empty``: null becomes ''; ``null``:
    blank becomes null.  Blank means empty or whitespace only.
    """
    x = col(c)
    blank = F.trim(x) == ""
    if policy == "na":
        return F.when(x.isNull() | blank, F.lit(blank_label)).otherwise(x)
    if policy == "sentinels":
        return F.when(x.isNull(), F.lit(null_label)).when(blank, F.lit(blank_label)).otherwise(x)
    if policy == "empty":
        return F.coalesce(x, F.lit(""))
    if policy == "null":
        return blank_to_null(x)
    raise ValueError(f"unknown blank policy {policy!r}")


def quarter_start(d: ColumnOrName) -> Column:
    return F.trunc(col(d), "quarter")


def quarter_end(d: ColumnOrName) -> Column:
    """Last day of the calendar quarter holding ``d``."""
    return F.last_day(F.add_months(F.trunc(col(d), "quarter"), 2))


def quarter_index(d: ColumnOrName) -> Column:
    """``year * 4 + quarter``; differences count quarter boundaries."""
    x = col(d)
    return F.year(x) * 4 + F.quarter(x)


def month_index(d: ColumnOrName) -> Column:
    """``year * 12 + month``: consecutive months differ by one."""
    x = col(d)
    return F.year(x) * 12 + F.month(x)


def month_end_from_index(idx: ColumnOrName) -> Column:
    """Inverse of ``month_index`` returning the month-end date."""
    i = col(idx) - 1
    y = F.floor(i / 12).cast("int")
    m = (i - y * 12 + 1).cast("int")
    return F.last_day(F.make_date(y, m, F.lit(1)))


def quarter_label(d: ColumnOrName) -> Column:
    """Label such as ``q12024`` for the first quarter of 2024."""
    x = col(d)
    return F.concat(F.lit("q"), F.quarter(x).cast("string"), F.year(x).cast("string"))


def to_units(x: ColumnOrName) -> Column:
    """Round a double money value to exact integer micro-units (half away from zero).

    Sums of units do not depend on the order of addition, so tests such as
    "both values are zero" give the same answer on every run and engine.
    """
    v = col(x).cast("double")
    mag = F.floor(F.abs(v) * float(UNITS_PER_DOLLAR) + 0.5)
    return F.when(v < 0, -mag).otherwise(mag).cast("long")


def from_units(u: ColumnOrName) -> Column:
    return col(u).cast("double") / float(UNITS_PER_DOLLAR)


def canonical_text(c: ColumnOrName) -> Column:
    """Text form used in digests: ISO dates, plain decimals, '' for null."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def digest(cols: Iterable[ColumnOrName], sep: str = "||") -> Column:
    """Lower-case hex MD5 of the canonical text of ``cols`` joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *[canonical_text(c) for c in cols]))


def ilike_any(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """True when ``c`` matches any SQL LIKE pattern, ignoring case."""
    x = col(c)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | x.ilike(p)
    return cond


def contains_any(c: ColumnOrName, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words``, ignoring case."""
    return ilike_any(c, [f"%{w}%" for w in words])


def recode(c: ColumnOrName, mapping: Mapping[str, str], default: str | Column | None = None,
           fold_case: bool = False) -> Column:
    """Map values through ``mapping``; unknown values pass through or take ``default``."""
    x = col(c)
    fallback = x if default is None else (F.lit(default) if isinstance(default, str) else default)
    if not mapping:
        return fallback
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k.upper() if fold_case else k), F.lit(v)]
    key = F.upper(x) if fold_case else x
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), fallback)


def first_match(rules: Iterable[tuple[Column, ColumnOrName]], default: ColumnOrName | None = None
                ) -> Column:
    """Ordered rule list: the first true condition wins; a null condition falls through."""
    out = None
    for cond, value in rules:
        v = F.lit(value) if isinstance(value, str) else value
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = F.lit(None) if default is None else (F.lit(default) if isinstance(default, str) else default)
    return d if out is None else out.otherwise(d)


def ts_ntz(value) -> Column:
    """A timestamp literal without zone, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
