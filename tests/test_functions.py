"""Column helpers: exact quantiles, text normalisation, masking, geo distance."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from larder.functions.quantiles import exact_quantiles
from larder.functions.text import full_match, mask, norm_title, title_or_unknown


def test_exact_quantiles_match_numpy_direct_and_narrowing(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(3):
        n = [1, 57, 3000][g]
        for _ in range(n):
            rows.append((g, rnd.choice([rnd.gauss(0, 1) * 10 ** g, 5.0, None])))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for limit in (200_000, 50):  # the second forces histogram narrowing rounds
        got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
               for r in exact_quantiles(df, ["g"], "v", probs, direct_limit=limit, bins=16).collect()}
        assert set(got) == {0, 1, 2}
        for g, qs in got.items():
            vals = np.array([v for gg, v in rows if gg == g and v is not None])
            assert qs == pytest.approx(np.quantile(vals, probs), rel=1e-12, abs=1e-12)


def test_values_of_large_groups_are_not_sorted_for_joins(spark, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def recorded(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Nulls and NaN do not count, repeated values do.
        df = spark.createDataFrame([(g, v) for g in (1, 2) for v in [*map(float, range(99)), 7.0, 7.0, None, math.nan]] + [(3, None)], "g int, v double")
        found = sorted(map(tuple, exact_quantiles(df, ["g"], "v", [0.25, 0.75], direct_limit=10, bins=4).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [(1, 23.0, 73.0), (2, 23.0, 73.0)]
    assert any("BroadcastHashJoin" in p for p in plans) and not any("SortMergeJoin" in p for p in plans)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [4, 1, 3, 2, 10]], "v double")
    r = exact_quantiles(df, [], "v", [0.5, 0.75]).first()
    assert (r["q0"], r["q1"]) == (3.0, 4.0)


def test_text_helpers(spark):
    # Made-up values for the test: padded, mixed-case and accented text.
    df = spark.createDataFrame([(" IN TRANSIT ",), ("délayed",), (None,), ("  ",)], "s string")
    got = df.select(norm_title("s").alias("t"), title_or_unknown("s").alias("u"),
                    mask("s").alias("m")).collect()
    assert [r["t"] for r in got] == ["In Transit", "Délayed", None, ""]
    assert [r["u"] for r in got] == ["In Transit", "Délayed", "Unknown", "Unknown"]
    assert [r["m"] for r in got] == ["*" * 12, "*" * 7, None, "**"]


def test_full_match_rejects_trailing_newline(spark):
    # Made-up e-mail addresses for the test.
    df = spark.createDataFrame([("a@b.co",), ("a@b.co\n",), ("a b@c.d",), ("A@B.CO ",)], "e string")
    got = [r[0] for r in df.select(full_match("e", r"^[^@\s]+@[^@\s]+\.[^@\s]+$")).collect()]
    assert got == [True, False, False, False]
