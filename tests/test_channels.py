"""Ordered channel rules on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from recurra.operators import channels
from recurra.sources.tables import SCHEMAS

COLUMNS = SCHEMAS["channel_rules"].names


def _rules(spark, *rules: dict):
    rows = [tuple({"fact": "f", "step": 1, "channel": "Direct", **rule}.get(c) for c in COLUMNS) for rule in rules]
    return spark.createDataFrame(rows, SCHEMAS["channel_rules"])


def _decide(spark, table, lines):
    df = spark.createDataFrame(lines, "id int, product string, date date, ext string, name string, type string")
    decision = channels.channel_decision(channels.ordered_rules(table, "f"), {
        "product": "product", "date": "date", "external_id": "ext", "name": "name", "type": "type"})
    return {r.id: tuple(r.d) for r in df.select("id", decision.alias("d")).collect()}


def test_first_applying_rule_decides_and_step_two_corrects_ecomm(spark):
    table = _rules(
        spark, {"rule_id": 5, "type": "Invoice"}, {"rule_id": 2, "product": "A", "channel": "Ecomm"},
        {"rule_id": 3, "product": "B", "external_blank": True, "last_date": dt.date(2022, 6, 30)},
        {"rule_id": 4, "name_part": "SiGnal", "external_blank": False}, {"rule_id": 1, "fact": "other"},
        {"rule_id": 6, "datasource": "absent"},
        {"rule_id": 9, "step": 2, "product": "A", "type": "Journal"}, {"rule_id": 8, "step": 2, "product": "C"})
    day = dt.date(2022, 6, 30)
    got = _decide(spark, table, [
        (1, "A", day, None, None, "Invoice"),       # rule 2 comes before rule 5
        (2, "A", day, None, None, "Journal"),       # corrected by step 2
        (3, "B", day, "", None, None),              # blank id, last day included
        (4, "B", day + dt.timedelta(1), None, None, None),
        (5, "B", None, None, None, None),           # a missing date meets no date condition
        (6, None, day, "x", "The Signals Ltd", None),
        (7, None, day, None, "The Signals Ltd", None),
        (8, "C", day, None, None, "Invoice"),       # Direct already: step 2 isn't asked
        (9, "C", day, None, None, None),
        (10, "a", day, None, None, "invoice")])     # values compare exactly
    assert got == {
        1: ("Ecomm", 2, "Ecomm"), 2: ("Ecomm", 2, "Direct"), 3: ("Direct", 3, "Direct"), 4: ("Ecomm", None, "Ecomm"),
        5: ("Ecomm", None, "Ecomm"), 6: ("Direct", 4, "Direct"), 7: ("Ecomm", None, "Ecomm"), 8: ("Direct", 5, "Direct"),
        9: ("Ecomm", None, "Direct"), 10: ("Ecomm", None, "Ecomm")}


def test_no_rules_and_too_many(spark, monkeypatch):
    table = _rules(spark, {"rule_id": 1, "fact": "other"}, {"rule_id": 2, "fact": "other"})
    assert _decide(spark, table, [(1, "A", None, None, None, None)]) == {1: ("Ecomm", None, "Ecomm")}
    monkeypatch.setattr(channels, "MOST_RULES", 1)
    with pytest.raises(ValueError):
        channels.ordered_rules(table, "other")
