"""Ordered scans against a plain sequential computation, with one key owning most rows."""

import random

import pytest
from pyspark.sql import functions as F

from bobbin.operators.sequence import number_rows, previous_state, running_sums
from tests.support import rows_of


def _rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        out.append((i, key, rnd.randint(0, 5), rnd.randint(-10, 10), rnd.choice([None, True, False])))
    return out


def test_running_sums_and_numbers(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "id long, k string, t int, v long, s boolean")
    got = running_sums(df, ["k"], ["t", "id"], {"run": F.col("v"), "n": F.lit(1)}, partitions=7).collect()
    want = {}
    acc = {}
    for i, k, t, v, _ in sorted(data, key=lambda r: (r[2], r[0])):
        s, c = acc.get(k, (0, 0))
        acc[k] = (s + v, c + 1)
        want[i] = acc[k]
    assert {r.id: (r.run, r.n) for r in got} == want
    glob = number_rows(df, [F.col("t").desc(), F.col("id").desc()], "pos", partitions=5).collect()
    order = sorted(data, key=lambda r: (-r[2], -r[0]))
    assert {r.id: r.pos for r in glob} == {r[0]: i + 1 for i, r in enumerate(order)}


def test_sums_by_period_equal_those_over_ranges(spark):
    df = spark.createDataFrame(_rows(3), "id long, k string, t int, v long, s boolean")
    sums = {"run": F.col("v"), "n": F.lit(1)}
    whole = running_sums(df, ["k"], ["t", "id"], sums, partitions=3)
    for period in (F.col("t"), F.col("t") > 2, F.lit(0)):
        assert rows_of(running_sums(df, ["k"], ["t", "id"], sums, period=period).collect()) == rows_of(whole.collect())
    back = [F.col("t").desc(), F.col("id").desc()]
    assert rows_of(number_rows(df, back, "n", keys=["k"], period=F.col("t"), latest_first=True).collect()) == rows_of(
        number_rows(df, back, "n", keys=["k"], partitions=3).collect())


@pytest.mark.parametrize("latest_first", [False, True])
@pytest.mark.parametrize("width", [1, 3, 100])
def test_previous_state(spark, width, latest_first):
    data = _rows(2)
    df = spark.createDataFrame(data, "id long, k string, t int, v long, s boolean")
    got = previous_state(df, ["k"], ["t", "id"], F.col("s"), "before", period=F.expr(f"t div {width}"),
                         latest_first=latest_first).collect()
    want, last = {}, {}
    for i, k, t, v, s in sorted(data, key=lambda r: (r[2], r[0]), reverse=latest_first):
        want[i] = last.get(k)
        if s is not None:
            last[k] = s
    assert {r.id: r.before for r in got} == want


def test_carries_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame(_rows(2), "id long, k string, t int, v long, s boolean")
    found = previous_state(df, ["k"], ["t", "id"], F.col("s"), "before", period=F.col("t"))
    found.collect()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("latest_first", [False, True])
def test_previous_state_in_one_pass(spark, latest_first):
    df = spark.createDataFrame(_rows(4), "id long, k string, t int, v long, s boolean")
    whole, cut = (previous_state(df, ["k"], ["t", "id"], F.col("s"), "before", period=p, latest_first=latest_first)
                  for p in (None, F.col("t")))
    assert rows_of(whole.collect()) == rows_of(cut.collect())


def test_hot_key_is_split_over_segments(spark):
    from bobbin.operators.sequence import PART, _segments
    rows = [(i, "hot" if i % 3 else f"k{i}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    parts = _segments(df, ["k"], ["t"], 8).where("k = 'hot'").select(PART).distinct().count()
    assert parts >= 4
