import math
import random

import numpy as np
from pyspark.sql import functions as F

from bobbin.llm import hard_negatives
from bobbin.llm.hard_negatives import Mining, mine_hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, score string"


def hard_negatives_of(rows, step, mining=Mining()):
    """Every pair scored and sorted in full."""
    good = {i: (i, label, np.array([math.floor(256 * x) for x in v])) for i, v, label, *_ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, own, vector in good.values():
        if anchor % step:
            continue
        scores = sorted((-int(vector @ v), i, label) for i, label, v in good.values() if i != anchor and len(v) == len(vector))
        for high, positive in [(-s, i) for s, i, label in scores if label == own][:mining.positives]:
            near = [(i, -s) for s, i, label in scores
                    if label != own and mining.lowest * high <= -100 * s <= 100 * high][:mining.negatives]
            out += [(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def odd_rows(n, seed):
    """Made-up vectors with many ties, two lengths, one label with half of the rows, and unusable rows."""
    draw = random.Random(seed)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(draw.choice([4, 4, 4, 6]))], draw.choice([0, 0, 0, 1, 2, 3]), "x")
            for i in range(n)]
    return rows + [(n, None, 1, ""), (n + 1, [], 1, ""), (n + 2, [1.0, None, 1.0, 1.0], 1, ""), (n + 3, [1.0] * 4, None, ""),
                   (n + 4, [math.nan] * 4, 1, ""), (n + 5, [math.inf] * 4, 1, ""), (None, [1.0] * 4, 1, ""), rows[0], rows[0], rows[7]]


def test_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", 16)  # several groups of anchors
    rows = odd_rows(500, 5)
    got = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == hard_negatives_of(rows, 7)


def test_other_windows(spark):
    rows, mining = odd_rows(200, 6), Mining(positives=2, negatives=30, lowest=50)
    got = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0, mining)
    wide = hard_negatives_of(rows, 20, mining)
    assert wide and sorted(map(tuple, got.collect())) == wide


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 7 == 0).collect() == []
