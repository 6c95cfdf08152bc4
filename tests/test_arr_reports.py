"""Renewals and the yearly bridge on hand-built lines and balances."""

from __future__ import annotations

import datetime as dt

from recurra.plans import arr_reports


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_a_line_is_renewed_by_any_line_that_runs_the_day_after(spark):
    lines = [("A", "P", "2025-01-01", "2025-12-31", 100.0), ("A", "P", "2026-01-01", "2026-12-31", 120.0),
             ("A", "P", "2025-06-01", "2026-02-01", 5.0),     # overlaps the next line
             ("B", "P", "2025-01-01", "2025-12-31", 50.0), ("B", "P", "2026-01-02", "2026-03-01", 60.0),  # a day late
             (None, "P", "2025-01-01", "2025-12-31", None), (None, "P", "2025-12-31", "2026-01-01", 1.0),
             ("C", "Q", "2026-05-01", "2026-04-01", 9.0), ("C", "Q", None, "2026-04-01", 9.0),
             ("C", "Q", "2026-01-01", "2026-01-01", 7.0), ("C", "Q", "2026-01-01", "2026-01-01", -7.0)]
    df = spark.createDataFrame([(p, q, s and _day(s), _day(e), a) for p, q, s, e, a in lines],
                               "parent_clean string, product string, contract_start date, contract_end date, acv double")
    got = {(str(r.quarter_end), r.product): tuple(r)[2:] for r in arr_reports.renewals_from(df, _day("2026-03-01")).collect()}
    assert got == {
        ("2025-12-31", "P"): (3, 150.0, 100.0, 50.0, 0.0, 100 / 150),
        ("2026-03-31", "P"): (3, 66.0, 5.0, 1.0, 60.0, 5 / 6),
        ("2026-12-31", "P"): (1, 120.0, 0.0, 0.0, 120.0, None),
        ("2026-03-31", "Q"): (2, 0.0, 0.0, 0.0, 0.0, None)}


def test_bridge_tells_new_from_returning_and_balances(spark):
    # Units are millionths; month 24312 is December 2025.
    rows = [("new", 24312, 500, 0), ("back", 24300, 300, 0), ("back", 24309, 0, 100), ("back", 24312, 200, 0),
            ("up", 24312, 150, 100), ("down", 24312, 60, 100), ("gone", 24312, 0, 80), (None, 24312, 40, 40), ("dust", 24312, 0.004, 10)]
    df = spark.createDataFrame([(p, m, round(c * 1e6), round(y * 1e6)) for p, m, c, y in rows], "parent_clean string, m int, cur long, prior_y long")
    got = {str(r.quarter_end): r for r in arr_reports.bridge_from(df).collect()}
    r = got["2025-12-31"]
    assert (r.opening, r.new_arr, r.returning_arr, r.expansion, r.contraction, r.churn, r.closing) == (330, 500, 200, 50, 40, 90, 950)
    assert abs(r.net_retention - 250 / 330) < 1e-12 and abs(r.gross_retention - 200 / 330) < 1e-12
    assert all(r.opening + r.new_arr + r.returning_arr + r.expansion - r.contraction - r.churn == r.closing for r in got.values())
    assert got["2024-12-31"].net_retention is None
