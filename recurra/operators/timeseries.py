"""Period series: active-month expansion, level changes, sparse lags and calendars.

Three rewrites keep these jobs linear in the data:

* Month expansion is a ``Generate`` (``explode_outer`` over a ``sequence`` of
  month starts) instead of a range join against a calendar, so it never
  shuffles and never builds a nested-loop join.
* Prior-period values use a *sparse lag*: every aggregated value is emitted once
  at its own period as the current value and once ``k`` periods later as the
  prior value, and one hash aggregate adds them up.  Work follows the active
  rows instead of the dense product of tuples and calendar, and only periods
  where either value is non-zero survive.

Values are summed as exact integer micro-units (see ``to_units``) so that sums
and zero tests do not depend on the order of addition.  The sums are decimals,
since those of a large ledger do not fit a long.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.columns import ColumnOrName, col, month_end_from_index, month_index

# Type of summed micro-units.
UNIT_SUM = "decimal(38,0)"


def expand_active_months(df: DataFrame, start: str, end: str, out: str = "month_end"
                         ) -> DataFrame:
    """One row per month-end inside ``[start, end]``, with every input column.

    The first month-end is the start's; the last is the one before the month
    holding ``end + 1 day``.  A line covering no month-end, with a missing date or
    with a reversed interval survives once with a null month-end.
    """
    s, e = col(start), col(end)
    first = F.trunc(s, "month")
    last = F.add_months(F.trunc(F.date_add(e, 1), "month"), -1)
    valid = s.isNotNull() & e.isNotNull() & (F.last_day(s) <= F.date_sub(F.trunc(F.date_add(e, 1), "month"), 1))
    months = F.when(valid, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return (df.withColumn("_month_start", F.explode_outer(months))
            .withColumn(out, F.last_day("_month_start")).drop("_month_start"))


def with_active_span(df: DataFrame, start: str, end: str) -> DataFrame:
    """Adds ``first_m`` and ``last_m``, the month indexes between which ``expand_active_months``
    lists a line; both are null where it lists none."""
    first, last = month_index(start), month_index(F.date_add(end, 1)) - 1
    return df.withColumns({"first_m": F.when(first <= last, first), "last_m": F.when(first <= last, last)})


# Partitions of line changes per shuffle partition of the session: after the shuffle a line
# becomes up to eight rows, which are summed and sorted.
CHANGE_PARTITIONS = 4


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Given as a number, it keeps adaptive execution from merging partitions that are small as
    shuffled but many times larger once lagged values are added and sorted.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def level_changes(lines: DataFrame, keys: Sequence[str], units: str = "units",
                  together: Sequence[str] | None = None) -> DataFrame:
    """Per key and month index ``m``, how much more the active lines hold than the month before.

    ``lines`` have ``first_m`` and ``last_m`` (see ``with_active_span``).  Every month in which
    a line starts, or is over for the first time, has a row, even if its change is 0.  Each line
    is shuffled once, as one row, by the keys in ``together`` (all by default), so that windows
    and sums over these and further keys find their rows in place.
    """
    amount = F.coalesce(F.col(units), F.lit(0)).cast(UNIT_SUM)
    ends = F.array(F.struct(F.col("first_m").alias("m"), amount.alias("change")),
                   F.struct((F.col("last_m") + 1).alias("m"), (-amount).alias("change")))
    return (lines.where(F.col("first_m").isNotNull())
            .repartition(CHANGE_PARTITIONS * shuffle_partitions(lines), *(together or keys))
            .select(*keys, F.inline(ends)).groupBy(*keys, "m").agg(F.sum("change").alias("change")))


def last_active_month(lines: DataFrame) -> Column:
    """Scalar subquery: the last month index in which any line is active."""
    return lines.select(F.max("last_m")).scalar()


def level_spans(changes: DataFrame, keys: Sequence[str], lags: dict[str, int],
                last_period: ColumnOrName, carried: Sequence[str] = ()) -> DataFrame:
    """Spans of months over which a key's value and all its lagged values stay the same.

    Per span: the keys, the ``carried`` columns (equal in all rows of a key), ``first_m``,
    ``last_m``, ``cur`` and for each name and step in ``lags`` the value ``step`` months
    earlier.  Spans cover every month of a key's lines, also where the sum is 0, and end
    with ``last_period``.  A key has as many rows as its lines' first and last months at most.
    """
    steps = {"cur": 0, **lags}
    moved = F.array(*[F.struct((F.col("m") + step).alias("first_m"), F.lit(n).alias("_step"), F.col("change").alias("_by"))
                      for n, step in enumerate(steps.values())])
    in_order = Window.partitionBy(*keys).orderBy("first_m")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def level(n: int) -> Column:
        change = F.when(F.col("_step") == n, F.col("_by")).cast(UNIT_SUM)
        return F.coalesce(F.sum(change).over(so_far), F.lit(0)).cast(UNIT_SUM)

    # Changes that meet in a month are not summed before, as a table of all sums takes far more
    # memory than sorting narrow rows.  Only the last row of a month, which holds them all, has a span.
    spans = changes.select(*keys, *carried, F.inline(moved)).select(
        *keys, *carried, "first_m", F.lead("first_m").over(in_order).alias("_next"),
        *[level(n).alias(name) for n, name in enumerate(steps)])
    spans = spans.where(F.col("_next").isNotNull()).withColumn("last_m", F.least(F.col("_next") - 1, col(last_period)))
    return spans.where(F.col("first_m") <= F.col("last_m")).select(*keys, *carried, "first_m", "last_m", *steps)


def lagged_levels(lines: DataFrame, keys: Sequence[str], lags: dict[str, int]) -> DataFrame:
    """Current and lagged sums per key and month ``m`` in which any of them is not 0."""
    spans = level_spans(level_changes(lines, keys), keys, lags, last_active_month(lines))
    some = reduce(Column.__or__, [F.col(n) != 0 for n in ("cur", *lags)])
    return (spans.where(some)
            .select(*keys, F.explode(F.sequence("first_m", "last_m")).alias("m"), "cur", *lags))


def sparse_lag(series: DataFrame, keys: Sequence[str], period: str, value: str,
               lags: dict[str, int], last_period: ColumnOrName,
               period_filter: Column | None = None) -> DataFrame:
    """Current value and lagged values per key and period, without a dense scaffold.

    ``series`` holds one value per key and integer ``period``.  For each name and
    step in ``lags`` the result carries the value ``step`` periods earlier (0 when
    absent).  Shifted rows past ``last_period`` are dropped.  Rows where every
    value is 0 are dropped.  Keys group null-safely.
    """
    src = series if period_filter is None else series.where(period_filter)
    names = ["cur", *lags]
    amount, zero = F.col(value).cast(UNIT_SUM), F.lit(0).cast(UNIT_SUM)
    entries = [F.struct(F.col(period).alias("_p"), *[
        (amount if n == "cur" else zero).alias(n) for n in names])]
    for name, step in lags.items():
        entries.append(F.struct((F.col(period) + step).alias("_p"), *[
            (amount if n == name else zero).alias(n) for n in names]))
    exploded = src.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.*")
    exploded = exploded.where(F.col("_p") <= col(last_period))
    agg = exploded.groupBy(*keys, "_p").agg(*[F.sum(n).alias(n) for n in names])
    nonzero = F.lit(False)
    for n in names:
        nonzero = nonzero | (F.col(n) != 0)
    return agg.where(nonzero).withColumnRenamed("_p", period)


def month_series(df: DataFrame, keys: Sequence[str], units: str = "units",
                 month_end: str = "month_end") -> DataFrame:
    """Sum of ``units`` per key and month index, for rows with a month-end."""
    return (df.where(F.col(month_end).isNotNull())
            .groupBy(*keys, month_index(month_end).alias("m"))
            .agg(F.coalesce(F.sum(F.col(units).cast(UNIT_SUM)), F.lit(0).cast(UNIT_SUM))
                 .alias("units")))


def month_bounds(series: DataFrame, period: str = "m") -> tuple[Column, Column]:
    """Scalar subqueries returning the first and last month index of a series."""
    return (series.select(F.min(period)).scalar(), series.select(F.max(period)).scalar())


def calendar(series: DataFrame, period: str = "m") -> DataFrame:
    """Month indexes from the first to the last of ``series``: one row per month.

    Built from a single bounds row with ``sequence``; its size is the number of
    months spanned, not the number of rows.
    """
    b = series.agg(F.min(period).alias("lo"), F.max(period).alias("hi"))
    return b.select(F.explode(F.sequence("lo", "hi")).alias(period))


def with_month_end(df: DataFrame, period: str = "m", out: str = "month_end") -> DataFrame:
    return df.withColumn(out, month_end_from_index(period))


def is_quarter_end_month(period: ColumnOrName) -> Column:
    """True when a month index falls on March, June, September or December."""
    return F.pmod(col(period) - 1, 3) == 2
