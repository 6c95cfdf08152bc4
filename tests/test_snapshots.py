"""The current load of each feed is chosen inside the Parquet scan."""

from __future__ import annotations

from recurra.sources.snapshots import latest_snapshot


def test_newest_day_reaches_the_scan(spark, small_root, capsys):
    ledger = spark.read.parquet(f"{small_root}/ledger_lines.parquet").where("feed = 'history'")
    newest = latest_snapshot(ledger, grain="date")
    newest.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(ver_date" in line or "ver_date >=" in line for line in pushed), pushed
    day = ledger.selectExpr("max(to_date(ver_date))").first()[0]
    assert newest.count() == ledger.where(f"to_date(ver_date) = date'{day}'").count() > 0
