"""Column helpers on hand-built values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recurra.functions.columns import fill_blanks


def test_fill_blanks_policies(spark):
    df = spark.createDataFrame([("a",), ("",), ("  ",), (None,)], "v string")

    def run(policy, **kw):
        return [r[0] for r in df.select(fill_blanks(F.col("v"), policy, **kw)).collect()]

    assert run("na") == ["a", "N/A", "N/A", "N/A"]
    assert run("sentinels", blank_label="(blank)", null_label="(null)") == [
        "a", "(blank)", "(blank)", "(null)"]
    assert run("empty") == ["a", "", "  ", ""]
    assert run("null") == ["a", None, None, None]
    with pytest.raises(ValueError):
        fill_blanks("v", "other")
