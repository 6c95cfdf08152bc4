"""Cohorts, product paths, the outlook, earned revenue and line versions on hand-built rows."""

from __future__ import annotations

import datetime as dt

from recurra.plans import arr_growth, ledger_history, revenue
from recurra.plans.arr import with_units


def _day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def test_cohorts_keep_quarters_in_which_nothing_is_left(spark):
    rows = [("A", "2025-02-28", "Renewal", 100.0), ("A", "2025-03-31", "Renewal", 40.0), ("A", "2025-03-31", None, 60.0),
            ("B", "2025-03-31", " Renewal", 50.0), ("B", "2025-06-30", "New", 30.0), (None, "2025-04-30", "New", 9.0),
            ("late", "2026-03-31", "New", 5.0), ("dust", "2025-03-31", "New", 0.004)]
    df = spark.createDataFrame([(p, _day(m), o, round(a * 1e6)) for p, m, o, a in rows], "parent_clean string, month_end date, order_type string, units long")
    got = {(str(r.first_sale), r.age_quarters): tuple(r)[3:] for r in arr_growth.cohorts_from(df, _day("2025-09-01")).collect()}
    assert got == {("2025-03-31", 1): (2, 2, 150.0, 110.0, 40.0, 1.0, 1.0), ("2025-03-31", 2): (2, 1, 30.0, 30.0, 0.0, 0.5, 0.2),
                   ("2025-03-31", 3): (2, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
                   ("2025-06-30", 1): (1, 0, 0.0, 0.0, 0.0, 0.0, None), ("2025-06-30", 2): (1, 0, 0.0, 0.0, 0.0, 0.0, None)}


def test_paths_count_later_starts_only(spark):
    rows = [("A", "P", "2025-01-31", 10.0), ("A", "Q", "2025-03-31", 7.0), ("A", "Q", "2025-04-30", 99.0), ("A", "R", "2025-03-31", 1.0),
            ("B", "P", "2025-01-31", 10.0), ("B", "Q", "2025-01-31", 7.0), ("C", "Q", "2025-01-31", 0.001), ("C", "Q", "2025-05-31", 3.0),
            (" ", "P", "2025-01-31", 1.0), (" ", "Q", "2025-02-28", 1.0), (None, "P", "2025-01-31", 1.0), ("C", "", "2025-06-30", 1.0)]
    df = spark.createDataFrame([(p, q, _day(m), round(a * 1e6)) for p, q, m, a in rows], "parent_clean string, product string, month_end date, units long")
    got = {tuple(r) for r in arr_growth.paths_from(df).collect()}
    assert got == {("P", "Q", 2, 1, 0.5, 2.0, 7.0), ("P", "R", 2, 1, 0.5, 2.0, 1.0)}


def test_outlook_carries_expiring_contracts_at_the_renewal_rate(spark):
    lines = spark.createDataFrame([(c, "P", _day(s), _day(e), a) for c, s, e, a in [
        ("A", "2024-06-01", "2025-05-31", 30.0), ("A", "2025-06-01", "2026-02-28", 40.0),       # renewed, then open until February
        ("B", "2024-06-01", "2025-05-31", 10.0), ("B", None, "2026-01-01", 5.0)]] + [("C", None, None, None, 1.0)],
        "parent_clean string, product string, contract_start date, contract_end date, acv double")
    plan = spark.sql("select 'P' product, date'2026-03-02' date, 35.5bd amount_usd union all select 'planned', date'2020-01-01', 1bd")
    got = {(r.product, str(r.month_end)): tuple(r)[2:] for r in arr_growth.outlook_from(lines, plan, _day("2025-12-15")).collect()}
    assert len(got) == 36 and {product for product, _ in got} == {"P", "planned", None}
    assert got["P", "2026-02-28"][:4] == (40.0, 0.75, 0.0, 40.0)
    assert got["P", "2026-03-31"][:4] == (0.0, 0.75, 30.0, 30.0) and got["P", "2026-03-31"][5] == -5.5
    assert got["planned", "2025-12-31"] == (0.0, 0.0, 0.0, 0.0, 0, 0.0)


def test_schedule_defers_and_anticipates(spark):
    lines = spark.createDataFrame([(p, _day(d), _day(s), _day(e), a, once) for p, d, s, e, a, once in [
        ("early", "2025-01-10", "2025-03-01", "2025-04-30", 61.0, False), ("late", "2025-04-10", "2025-03-01", "2025-04-30", 61.0, None),
        ("once", "2025-01-10", "2025-03-01", "2025-04-30", 5.0, True), ("once", "2025-02-10", "2025-03-01", "2025-02-01", 6.0, None),
        (None, "2025-01-10", None, "2025-04-30", 7.0, False)]],
        "product string, date date, contract_start date, contract_end date, amount_usd double, at_once boolean")
    rows = revenue.schedule_from(lines.withColumn("amount_usd", lines.amount_usd.cast("decimal(20,2)"))).collect()
    got = {(r.product, r.month.month): (float(r.billed_usd), *tuple(r)[3:]) for r in rows}
    assert got == {("early", 1): (61, 0, 61, 0), ("early", 2): (0, 0, 61, 0), ("early", 3): (0, 31, 30, 0), ("early", 4): (0, 30, 0, 0),
                   ("late", 3): (0, 31, 0, 31), ("late", 4): (61, 30, 0, 0), ("once", 1): (5, 5, 0, 0), ("once", 2): (6, 6, 0, 0), (None, 1): (7, 7, 0, 0)}


def test_versions_end_at_the_next_load_without_the_same_state(spark):
    def load(feed: str, stamp: str, *amounts: tuple[int, str]) -> list[tuple]:
        return [(feed, line, 1, amount, stamp) for line, amount in amounts]

    rows = (load("recent", "2026-01-01 08:00:00", (1, "5.00"), (2, "1.00")) + load("recent", "2026-01-01 09:00:00", (1, "5.0"))
            + load("recent", "2026-01-01 10:00:00", (1, "6"), (2, "1.00")) + load("history", "2026-01-01 08:00:00", (1, "3"))
            + load("history", "2026-01-01 09:00:00", (1, "4")))
    df = spark.createDataFrame(rows, "feed string, transaction_id long, lineid int, amount_usd string, ver_date string")
    df = df.withColumn("ver_date", df.ver_date.cast("timestamp_ntz"))
    got = {(r.feed, r.transaction_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.change, r.copies, float(r.amount_usd))
           for r in ledger_history.line_versions(df).collect()}
    assert got == {("recent", 1, 8, 10, "New", 1, 5.0), ("recent", 1, 10, None, "Changed", 1, 6.0), ("recent", 2, 8, 9, "New", 1, 1.0),
                   ("recent", 2, 10, None, "Returned", 1, 1.0), ("history", 1, 9, None, "New", 2, 7.0)}


def test_product_paths_of_contract_lines(spark):
    lines = spark.createDataFrame([("A", "P", _day("2025-01-01"), _day("2999-12-31"), 5.0), ("A", "Q", _day("2025-02-10"), _day("2025-12-31"), 0.004),
                                   ("A", "Q", _day("2025-04-01"), _day("2025-12-31"), 2.0), ("B", "P", _day("2025-03-01"), _day("2025-03-31"), 1.0)],
                                  "parent_clean string, product string, contract_start date, contract_end date, acv double")
    got = [tuple(r) for r in arr_growth.paths_among(with_units(lines)).collect()]
    assert got == [("P", "Q", 2, 1, 0.5, 3.0, 2.004)]
